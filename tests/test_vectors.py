"""Small hand-built inputs for the column rules, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from confsift.functions import jsontree as J
from confsift.functions.keys import with_component_ids
from confsift.operators import examples as E
from confsift.operators.discovery import discover_components
from confsift.operators.latest import latest_jobs
from confsift.policy import Policy
from tests.conftest import rows

OK = '{"component_id":"c","config_example":{"a":1},"config_row_example":{}}'


def test_key_splitting(spark):
    df = spark.createDataFrame([("1", "1_s", "a_s_b_s"), ("2", "12", "x_y_z"), ("3", None, "k_s"), ("4", "p_s", None)],
                               "config_id string, project_id string, component_key string")
    got = rows(with_component_ids(df), ["config_id", "stack_id", "component_id"])
    assert got == [("1", "s", "a_b"), ("2", "", "xyz"), ("3", None, None), ("4", "s", None)]


def test_latest_run_rules(spark):
    jobs = spark.createDataFrame([
        ("j1", "c", "2024-01-01T00:00:00Z", "success"), ("j2", "c", "2024-01-02T00:00:00Z", "error"),
        ("j3", "d", None, "success"), ("j4", "d", "", "error"), ("j5", "d", "2023-01-01T00:00:00Z", "warning"),
        ("j7", "e", "2024-01-01T00:00:00Z", "error"), ("j8", "e", "2024-01-01T00:00:00Z", "success"),
        ("j8", "e", "2024-01-01T00:00:00Z", "success"), ("j9", None, "2025-01-01T00:00:00Z", "success"),
        ("j6", "f", None, "error"), ("j7f", "f", "", "success")],
        "job_id string, config_id string, job_start_at string, job_status string")
    got = rows(latest_jobs(jobs), ["config_id", "job_id", "job_status", "n_runs"])
    assert got == [("c", "j2", "error", 2), ("d", "j5", "warning", 3), ("e", "j8", "success", 2),
                   ("f", "j7f", "success", 2)]


def test_discovery_order_and_policy(spark):
    # Made-up catalogue, policy and configurations for the test.
    cfg = spark.createDataFrame([
        ("c1", "1_s1", "b.x_s1", "extractor", '{"a":1}'), ("c2", "1_s1", "a.x_s1", "writer", '{"a":1}'),
        ("c3", "1_s2", "a.x_s2", "writer", '{"a":1}'), ("c4", "1_s1", "t-test.y_s1", "writer", '{"a":1}'),
        ("c5", "1_s1", "d.x_s1", None, '{"a":1}'), ("c6", "1_s3", "e.x_s3", "writer", '{"a":1}'),
        ("c7", "1_s1", "f.x_s1", "writer", "{}"), ("c8", "1_s1", "g.x_s1", "writer", "{ }")],
        "config_id string, project_id string, component_key string, component_type string, config_json string")
    jobs = spark.createDataFrame([(f"j{i}", f"c{i}", "2024-01-01T00:00:00Z", "success") for i in range(1, 9)],
                                 "job_id string, config_id string, job_start_at string, job_status string")
    comps = spark.createDataFrame([("b.x_s1", "public", "core"), ("a.x_s1", "public", None),
                                   ("a.x_s2", "private", "core")],
                                  "component_key string, component_listing string, component_origin string")
    policy = Policy.from_table(spark.createDataFrame(
        [("allow_stack", "s1"), ("allow_stack", "s2"), ("deny_type", "other"), ("deny_pattern", "T-TEST%")],
        "list_name string, value string"))
    got = [tuple(r) for r in discover_components(cfg, jobs, comps, policy).orderBy("ordinal").collect()]
    assert got == [(1, "b.x", "public", "core"), (2, "a.x", "private", "core"), (3, "a.x", "public", None),
                   (4, "g.x", None, None)]


def test_long_policy_lists_count_to_the_last_row(spark):
    denied = [("deny_component", f"c{i}") for i in range(20_000)]
    policy = Policy.from_table(spark.createDataFrame([("allow_stack", "s"), *denied], "list_name string, value string"))
    items = spark.createDataFrame([("c19999", "s", "writer"), ("c20000", "s", "writer"), ("c1", "t", "writer")],
                                  "component_id string, stack_id string, component_type string")
    got = {r.component_id: r.reason for r in policy.with_reason(items).collect()}
    assert got == {"c19999": "denied_id", "c20000": "kept", "c1": "stack"}


def test_fetch_item_without_row_or_start():
    text = J.item_text('{"a":1}', None, None)
    assert text == '{\n  "config_json": {\n    "a": 1\n  },\n  "config_row_json": {}\n}'
    assert J.item_text('{"a":1}', "", "2024-01-01T00:00:00Z").endswith('"job_start_at": "2024-01-01T00:00:00+00:00"\n}')
    assert J.item_text("{bad", None, None) is None


def test_page_vectors(spark):
    # Made-up example files for the test, one deliberately broken.
    with_row = OK.replace('"config_row_example":{}', '"config_row_example":{"a":1}')
    files = spark.createDataFrame([
        ("sample_data_p.jsonl", OK + "\n" + with_row),
        ("sample_data_q.jsonl", OK + "\n{bad\n" + OK),
        ("sample_data_r.jsonl", "```jsonl\n```"),
        ("sample_data_.jsonl", OK), ("p.md", OK), ("sample_data_s.jsonl.bak", OK)],
        "file_name string, body string")
    pages = {r.component_id: (r.markdown, r.n_examples) for r in E.render_example_pages(files).collect()}
    assert set(pages) == {"p", "q", "r"}
    p_md, p_n = pages["p"]
    assert p_n == 2 and "you need to create both." in p_md
    assert "Configuration Row Example 2" in p_md and "Configuration Row Example 1" not in p_md
    q_md, q_n = pages["q"]
    assert q_n == 2 and "you need to create both." not in q_md and "Configuration Example 2" in q_md
    assert pages["r"] == ("Below are samples how r can be configured\n\n", 0)
    has_rows = {r.component_id: r.has_rows for r in E.has_row_examples(files).collect()}
    assert has_rows == {"p": True, "q": False, "r": False}


def test_reader_line_boundaries(spark):
    # Made-up bodies with the line breaks an earlier run may have left.
    body = OK + "\r" + OK + "\x85" + OK + " " + "```" + OK + "\x0b" + OK.replace('"a":1', '"a":1,"a":2')
    files = spark.createDataFrame([("sample_data_z.jsonl", body)], "file_name string, body string")
    got = E.read_examples(files).orderBy("ordinal").collect()
    assert [r.ordinal for r in got] == [1, 2, 3]
    assert all(r.config_example == '{"a":1}' and r.config_row_example == "{}" for r in got)
    fence = E.unchecked_records(files.withColumn("body", F.lit(OK.replace('"a":1', '"a":"x```y"'))))
    assert rows(fence) == [("z", 1)]
