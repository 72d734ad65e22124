"""Publishing runs, and examples from a snapshot, on small made-up tables."""

from __future__ import annotations

import json

from confsift import jobs
from confsift.operators.validate import document_lines, validate_documents
from confsift.plans import from_snapshot
from confsift.plans.publish import publish_runs
from confsift.policy import Policy
from confsift.sources import snapshot
from confsift.sources.plain_files import read_files, write_files
from confsift.sources.tables import load_tables
from tests.conftest import extract

RECORD = '{"component_id":"%s","config_example":{"a":1},"config_row_example":{}}'


def test_first_run_of_a_component_is_published(spark, tmp_path):
    a, b = RECORD % "a.x", RECORD % "b.x"
    attempts = [(1, "late", "a.x", 1, a + "\n" + a, 5), (2, "late", "b.x", 1, b + "\r\n", 6), (3, "early", "a.x", 1, "{}", 2), (4, "early", "a.x", 2, a, 9),
                (5, "late", "done", 1, RECORD % "done", 5), (6, "late", "unknown", 1, b, 5), (7, "late", "s/x", 1, b, 5), (8, "late", "null", 1, None, 5)]
    table = spark.createDataFrame(attempts * 2, "doc_id long, run_id string, component_id string, attempt int, text string, generated_at long")
    found = spark.createDataFrame([(c,) for c in ("a.x", "a.x", "b.x", "done", "s/x", "null", "never")], "component_id string")
    folder = str(tmp_path / "out")
    old = {"sample_data_done.jsonl": "old\n\r", "b.x.md": "old page", "Sample_data_b.x.jsonl": ""}
    write_files(spark.createDataFrame(list(old.items()), "file_name string, body string"), folder)
    result = {r.file_name: (r.run_id, r.body) for r in publish_runs(table, found, folder).collect()}
    pages = {c: result.pop(f"{c}.md") for c in ("a.x", "b.x", "null")}
    assert result == {"sample_data_a.x.jsonl": ("early", a), "sample_data_b.x.jsonl": ("late", b + "\r\n"), "sample_data_null.jsonl": ("late", ""),
                      "sample_data_done.jsonl": (None, "old\n\r"), "Sample_data_b.x.jsonl": (None, "")}
    assert {run for run, _ in pages.values()} == {"early", "late"} and all("samples how" in page for _, page in pages.values())
    before = sorted(map(tuple, read_files(spark, folder).collect()))
    assert all(r.run_id is None for r in publish_runs(table, found, folder).collect())
    assert sorted(map(tuple, read_files(spark, folder).collect())) == before


def test_examples_from_a_snapshot_equal_those_of_the_warehouse(spark, tmp_path):
    folder = extract("sf0.001")
    t = load_tables(spark, folder)
    path, out = str(tmp_path / "records.csv"), str(tmp_path / "out")
    snapshot.write_snapshot(snapshot.snapshot_records(t.configurations, t.jobs, t.config_rows, t.components), path)
    found = from_snapshot.snapshot_examples(snapshot.read_snapshot(spark, path), Policy.from_table(t.policy_lists), out).collect()
    samples = {(r.component_id, r.sample_no, r.config_id, r.row_id) for r in jobs.build_samples(spark, folder).collect()}
    assert {(r.component_id, r.sample_no, r.config_id, r.row_id) for r in found} == samples
    assert all(json.loads(r.record)["component_id"] == r.component_id for r in found)
    ids = {r.component_id for r in found}
    assert {r.file_name for r in read_files(spark, out).collect()} == {f"sample_data_{c}.jsonl" for c in ids} | {f"{c}.md" for c in ids}
    docs = read_files(spark, out).where("file_name like '%.jsonl'").selectExpr("xxhash64(file_name) AS doc_id", "body AS text")
    assert validate_documents(docs).where("not is_valid").count() == 0 and document_lines(docs).count() == len(found)
