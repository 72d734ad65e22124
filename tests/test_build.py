"""The end-to-end build: outputs, their checks, and resuming."""

from __future__ import annotations

import json

from confsift.operators import examples as E
from confsift.operators.validate import validate_documents
from confsift.plans.build import build_examples
from confsift.policy import Policy
from confsift.sources.plain_files import read_files
from confsift.sources.tables import load_tables
from tests.conftest import extract


def test_build_writes_checked_outputs_and_resumes(spark, tmp_path):
    t = load_tables(spark, extract("sf0.01"))
    policy = Policy.from_table(t.policy_lists)
    out = str(tmp_path / "out")
    report = {r.component_id: r for r in build_examples(spark, t, policy, out, existing_files=t.example_files).collect()}
    assert report
    written = {c for c, r in report.items() if r.written}
    assert written
    files = {r.file_name: r.body for r in read_files(spark, out).collect()}
    assert set(files) == {f"sample_data_{c}.jsonl" for c in written} | {f"{c}.md" for c in written}
    for c in written:
        body = files[f"sample_data_{c}.jsonl"]
        assert all(json.loads(line)["component_id"] == c for line in body.split("\n"))
        assert 1 <= len(body.split("\n")) <= 10
        assert files[f"{c}.md"].count("Configuration Example ") == len(body.split("\n"))
    bodies = spark.createDataFrame([(i, files[f"sample_data_{c}.jsonl"]) for i, c in enumerate(written)], "doc_id long, text string")
    assert validate_documents(bodies).where("not is_valid").count() == 0
    # Components already in the output folder (the example_files table) are skipped.
    existing = {r.component_id for r in E.named_example_files(t.example_files).select("component_id").collect()}
    assert not (set(report) & existing)
    again = build_examples(spark, t, policy, out, existing_files=t.example_files).collect()
    assert {r.component_id for r in again} == set(report) - written
