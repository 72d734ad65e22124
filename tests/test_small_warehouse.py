"""Reports on one small warehouse, made up for the test, with the expected rows written out."""

from __future__ import annotations

import pytest

from confsift import jobs

TABLES = {
    "configurations": ("config_id string, project_id string, component_key string, component_type string, config_name string, config_json string, is_deleted string", [
        ("c1", "1_s", "a.x_s", "writer", "n1", '{"a":1}', "false"), ("c2", "1_s", "a.x_s", "writer", "n2", '{"a":2}', "false"),
        ("c3", "2_t", "a.x_t", "writer", None, '{"a":3}', None), ("c4", "2_s", "b.y_s", "writer", "n4", "{}", "true")]),
    "jobs": ("job_id string, config_id string, job_start_at string, job_status string", [
        ("j1", "c1", "2024-01-01T00:00:00Z", "success"), ("j2", "c1", "2024-01-02T00:00:00Z", "error"), ("j3", "c2", "2024-01-01T00:00:00Z", "success"),
        ("j4", "c3", "2024-01-01T00:00:00Z", "success"), ("j5", "gone", None, "error"), ("j5", "gone", None, "error")]),
    "config_rows": ("row_id string, config_id string, config_row_json string", [("r1", "c2", "{}"), ("r2", "c2", None), ("r2", "c2", None), ("r3", "gone", "{}")]),
    "components": ("component_key string, component_listing string, component_origin string", [("a.x_s", "public", "core"), ("a.x_t", "hidden", "core")]),
    "policy_lists": ("list_name string, value string", [("allow_stack", "s")]),
    "fetch_requests": ("request_id long, component_id string, skip_config_ids array<string>", [(1, "a.x", ["c2"]), (2, "a.x", None), (3, "a.x ", None)]),
    "example_files": ("file_name string, body string", [("sample_data_a.x.jsonl", ""), ("sample_data_z.jsonl", ""), ("a.x.md", "")]),
}

EXPECTED = {
    "discover_components": {(1, "a.x", "public", "core")},
    "regressed_configurations": {("c1", "j2", "error", 1)},
    "never_run_configurations": {("c4", "b.y", "n4", "true")},
    "job_status_summary": {("a.x", "error", 1), ("a.x", "success", 2)},
    "uncatalogued_components": {("b.y_s", 1)},
    "orphan_references": {("jobs", "gone", 2), ("config_rows", "gone", 1)},
    "job_duplicates": {("j5", 2, True)},
    "component_coverage": {("a.x", 3, 3, 2, 1, 2), ("b.y", 1, 0, 0, 0, 0)},
    "stack_component_matrix": {("s", "a.x", 2, 1), ("t", "a.x", 1, 1), ("s", "b.y", 1, 0)},
    "policy_exclusions": {("a.x", "s", "writer", "kept", 1), ("a.x", "t", "writer", "stack", 1)},
    "requested_items": {(2, 1, "c2", "r1"), (2, 2, "c2", "r2")},
    "stale_example_files": {("sample_data_z.jsonl", "z", "not_discovered"), ("a.x.md", None, "unrecognised")},
    "enriched_items": {
        ("c1", "s", "a.x", "writer", "n1", '{"a":1}', "public", "core", None, None, "j2", "2024-01-02T00:00:00Z", "error"),
        ("c2", "s", "a.x", "writer", "n2", '{"a":2}', "public", "core", "r1", "{}", "j3", "2024-01-01T00:00:00Z", "success"),
        ("c2", "s", "a.x", "writer", "n2", '{"a":2}', "public", "core", "r2", None, "j3", "2024-01-01T00:00:00Z", "success"),
        ("c3", "t", "a.x", "writer", None, '{"a":3}', "hidden", "core", None, None, "j4", "2024-01-01T00:00:00Z", "success")},
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, warehouse, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, warehouse).collect()]
    assert set(rows) == EXPECTED[name] and len(rows) == len(EXPECTED[name])
