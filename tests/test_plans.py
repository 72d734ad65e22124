"""Plan shapes: no all-pairs joins, and the core checks stay in the JVM."""

from __future__ import annotations

import pytest

from confsift import jobs
from confsift.plans.from_snapshot import split_records
from confsift.sources import snapshot
from tests.conftest import extract

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["discover_components", "validate_documents", "latest_job", "eligible_items",
                                  "line_checks", "example_file_audit", "policy_exclusions", "choose_attempts"])
def test_jvm_only(spark, name):
    plan = _plan(getattr(jobs, name)(spark, extract("sf0.001")))
    assert not any(k in plan for k in ALL_PAIRS + PYTHON), name


@pytest.mark.parametrize("name", ["fetch_payloads", "top_samples", "near_duplicate_configs", "requested_items",
                                  "approx_top_components_by_runs", "secret_exposure_audit"])
def test_no_all_pairs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, extract("sf0.001")))
    assert not any(k in plan for k in ALL_PAIRS), name


def test_scans_are_pruned(spark):
    plan = _plan(jobs.latest_job(spark, extract("sf0.001")))
    assert "PushedFilters: [IsNotNull(config_id)]" in plan
    assert "ReadSchema: struct<job_id:string,config_id:string,job_start_at:string,job_status:string>" in plan


def test_a_snapshot_is_split_once(spark, tmp_path):
    record = dict.fromkeys(snapshot.SNAPSHOT_COLUMNS, "x") | {"config_id": "1_s_c_2"}
    snapshot.write_snapshot(spark.createDataFrame([record] * 2, snapshot.SNAPSHOT_SCHEMA), f"{tmp_path}/records.csv")
    configurations, _, rows = split_records(snapshot.read_snapshot(spark, f"{tmp_path}/records.csv"))
    assert configurations.count() == 1 and rows.count() == 2
    assert not [f for table in (configurations, rows) for f in table.inputFiles() if f.endswith(".csv")]


def test_records_are_parsed_once(spark):
    record = dict.fromkeys(snapshot.SNAPSHOT_COLUMNS, "x")
    flat = spark.createDataFrame([record] * 3, snapshot.SNAPSHOT_SCHEMA)
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    for table in split_records(flat.mapInArrow(counted, flat.schema)):
        table.collect()
    assert parsed.value == 3


def test_payloads_read_working_configurations_only(spark):
    record = dict.fromkeys(snapshot.SNAPSHOT_COLUMNS) | {"config_json": '{"a":1}', "job_id": "j", "job_start_at": "2024", "job_status": "success"}
    records = [record | {"config_id": "works", "row_id": r} for r in ("r1", "r2", "r2", None)]
    records += [record | {"config_id": "empty", "config_json": "{}"}, record | {"config_id": "no text", "config_json": None},
                record | {"config_id": "failed", "job_status": "error"}, record | {"config_id": "never run", "job_id": None, "job_status": None}, record]
    flat = spark.createDataFrame(records, snapshot.SNAPSHOT_SCHEMA)
    found = [sorted(str(r.config_id) for r in table.collect()) for table in split_records(flat, only_working=True)]
    assert found == [["None", "works"], ["None", "works"], ["works"] * 3]
    everything = [sorted(str(r.config_id) for r in table.collect()) for table in split_records(flat)]
    assert everything == [["None", "empty", "failed", "never run", "no text", "works"], ["None", "empty", "failed", "no text", "works"], ["works"] * 3]
