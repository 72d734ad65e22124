"""Line-level checks and reports against plain-Python versions of their rules."""

from __future__ import annotations

import pytest

from confsift import jobs
from confsift.functions import jsontree as J
from tests.conftest import duck, extract

def _is_str(v):
    return isinstance(v, str) and not isinstance(v, J.Num)


def test_line_level_jobs(spark, tmp_path):
    """Documents and keys made up for the test; one line is deliberately broken."""
    own = '{"component_id":"c","config_example":{"#key":"<secret>"},"config_row_example":{}}'
    leak = '{"component_id":"d","config_example":{"#key":"v","a":[{"#b":1}]},"config_row_example":{}}'
    docs = [(1, "r", "c", 1, f"```\n {own}\r\n\n{leak}\nbroken"), (2, "r", None, 1, own), (3, "r", "c", 2, None), (2, "r", None, 1, own)]
    path = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, run_id string, component_id string, attempt int, text string") \
        .selectExpr("*", "timestamp'2024-01-01' AS generated_at").write.parquet(f"{path}/attempts.parquet")
    found = lambda job: {tuple(r) for r in job(spark, path).collect()}
    assert found(jobs.document_lines) == {(1, 1, own), (1, 2, leak), (1, 3, "broken"), (2, 1, own)}
    assert found(jobs.line_checks) == {(1, 1, "ok", True), (1, 2, "ok", False), (1, 3, "invalid_json", False), (2, 1, "ok", None)}
    assert found(jobs.component_id_mismatches) == {(1, 2, "c", "d")}
    assert found(jobs.leaked_secrets) == {(1, 2, 2)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_malformed_and_processors(spark, name):
    path = extract(name)
    con = duck(path)
    cfg = con.sql("SELECT config_id, config_json FROM configurations").df()
    rows = con.sql("SELECT DISTINCT row_id, config_id, config_row_json FROM config_rows").df()
    exp = set()
    for r in cfg.itertuples():
        if isinstance(r.config_json, str) and r.config_json != "" and J.parse(r.config_json) is J.MISSING:
            exp.add(("configurations", r.config_id, r.config_id, len(r.config_json)))
    for r in rows.itertuples():
        t = r.config_row_json
        if isinstance(t, str) and t != "" and J.parse(t) is J.MISSING:
            exp.add(("config_rows", r.row_id, r.config_id if isinstance(r.config_id, str) else None, len(t)))
    assert {tuple(r) for r in jobs.malformed_json(spark, path).collect()} == exp

    known = set(cfg.config_id)
    steps, users = {}, {}
    texts = [(r.config_id, r.config_json) for r in cfg.itertuples()]
    texts += [(r.config_id, r.config_row_json) for r in rows.itertuples() if r.config_id in known]
    for cid, t in texts:
        v = J.parse(t) if isinstance(t, str) else J.MISSING
        procs = dict(v).get("processors") if isinstance(v, J.Obj) else None
        if not isinstance(procs, J.Obj):
            continue
        for side in ("before", "after"):
            arr = dict(procs).get(side)
            if not isinstance(arr, list) or isinstance(arr, J.Obj):
                continue
            for step in arr:
                if isinstance(step, J.Obj) and isinstance(dict(step).get("definition"), J.Obj):
                    comp = dict(dict(step)["definition"]).get("component")
                    if _is_str(comp):
                        steps[comp] = steps.get(comp, 0) + 1
                        users.setdefault(comp, set()).add(cid)
    got = {r.processor: (r.n_configurations, r.n_steps) for r in jobs.processor_usage(spark, path).collect()}
    assert got == {p: (len(users[p]), steps[p]) for p in steps}


# Keys and credentials made up for the test.
@pytest.mark.parametrize("text,flags", [
    ('{"a":{"#token":"x"}}', (True, False, False)), ('{"api-key":1}', (False, True, False)),
    ('["https://u:p@h.example.com/x"]', (False, False, True)), ('{"user":"a","url":"https://h.example.com"}', (False, False, False))])
def test_secret_flags(text, flags):
    assert J.secret_flags(J.parse(text)) == flags


def test_attempt_outcomes_and_run_pages(spark):
    path = extract("sf0.01")
    chosen = jobs.choose_attempts(spark, path).collect()
    per_run = {}
    for r in chosen:
        c = per_run.setdefault(r.run_id, [0, 0, 0, 0])
        c[0] += 1
        c[1] += r.chosen_attempt == 1 and r.is_valid
        c[2] += r.chosen_attempt > 1 and r.is_valid
        c[3] += not r.is_valid
    got = {r.run_id: [r.n_components, r.n_first, r.n_retry, r.n_failed]
           for r in jobs.attempt_outcomes(spark, path).collect()}
    assert got == per_run
    pages = {(r.run_id, r.component_id): r.markdown for r in jobs.run_pages(spark, path).collect()}
    assert pages.keys() == {(r.run_id, r.component_id) for r in chosen}
    assert all(page.startswith(f"Below are samples how {c} can be configured\n\n") for (_, c), page in pages.items())
