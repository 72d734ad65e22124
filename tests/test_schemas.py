"""Schemas learned from configurations, and records that leave them, on small made-up tables."""

from __future__ import annotations

from confsift.operators.schemas import component_schemas, invented_settings
from confsift.policy import Policy

CONFIGS = [
    # The last ones are deliberately broken, not an object, or never worked.
    ("c1", "a_s", '{"db":{"host":"h","port":1},"tables":[{"name":"t","keys":["k"]},{"name":null}],"#key":{"deep":1}}'),
    ("c2", "a_s", ' {"db":{"host":"h"},"tables":[[{"name":"u"}],5],"on":true}'), ("c3", "a_s", '{"db":'), ("c4", "a_s", '[{"db":1}]'),
    ("c5", None, '{"x":[]}'), ("failed", "a_s", '{"never":1}'), ("c6", "b_s", '"text"')]


def schemas(spark):
    configurations = spark.createDataFrame(
        [(c, "1_s", key, text) for c, key, text in CONFIGS], "config_id string, project_id string, component_key string, config_json string")
    jobs = spark.createDataFrame([(f"j{c}", c, "2024-01-01T00:00:00Z", "error" if c == "failed" else "success") for c, _, _ in CONFIGS],
                                 "job_id string, config_id string, job_start_at string, job_status string")
    rows = spark.createDataFrame([("r1", "c1", '{"q":1}'), ("r1", "c1", '{"q":1}'), ("r2", "c2", '{"q":"one"}'), ("r3", "failed", '{"z":1}'),
                                  ("r4", "c2", None), ("r5", "c2", "{}")], "row_id string, config_id string, config_row_json string")
    policy = Policy.from_table(spark.createDataFrame([("allow_stack", "s")], "list_name string, value string"))
    return component_schemas(configurations, jobs, rows, policy)


def test_schemas(spark):
    found = {(r.component_id, r.part, "/".join(r.path)): (r.types, r.item_types, r.is_required, r.n_texts) for r in schemas(spark).collect()}
    assert found == {
        ("a", "config", "db"): (["object"], [], True, 2),
        ("a", "config", "db/host"): (["string"], [], True, 2),
        ("a", "config", "db/port"): (["number"], [], False, 1),
        ("a", "config", "tables"): (["array"], ["array", "number", "object"], True, 2),
        ("a", "config", "tables/name"): (["null", "string"], [], True, 2),
        ("a", "config", "tables/keys"): (["array"], ["string"], False, 1),
        ("a", "config", "#key"): (["object"], [], False, 1),
        ("a", "config", "on"): (["boolean"], [], False, 1),
        ("a", "row", "q"): (["number", "string"], [], False, 2),
        (None, "config", "x"): (["array"], [], True, 1)}


def test_invented_settings(spark):
    """Records made up for the test."""
    text = "\n".join([
        '{"config_example":{"db":{"host":5,"port":"<secret>","ssl":{"mode":1}},"tables":[{"title":1}],"new":{"a":{"b":1}},"#key":{"c":1}}}',
        '{"config_example":{"on":"<redacted>","db":null},"config_row_example":{"q":null,"z":{"y":1}}}',
        '{"config_example":[{"new":1}],"config_row_example":"q"}', "[1]", "{bad"])
    attempts = spark.createDataFrame([(1, "a", text), (1, "a", text), (2, "b", text), (3, None, text), (4, "a", None)],
                                     "doc_id long, component_id string, text string")
    found = invented_settings(attempts, schemas(spark)).collect()
    assert sorted((r.doc_id, r.line_no, r.part, "/".join(r.path), r.problem) for r in found) == [
        (1, 1, "config", "db/host", "other_type"), (1, 1, "config", "db/ssl", "unknown_key"), (1, 1, "config", "new", "unknown_key"),
        (1, 1, "config", "tables/title", "unknown_key"), (1, 2, "config", "db", "other_type"), (1, 2, "row", "q", "other_type"),
        (1, 2, "row", "z", "unknown_key")]
