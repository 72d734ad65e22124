"""Samples over several fetches, and why components stay pending, on small made-up tables."""

from __future__ import annotations

import random
import re

import pytest

from confsift.operators import fetch_series as F_series
from confsift.operators import samples as S
from confsift.operators.fetch_series import fetch_series
from confsift.policy import Policy
from confsift.sources.shared import shared_table

# Component a.x, newest first: six copies, a new one, a test, a new one. The second of b.x is deliberately not JSON.
CONFIGS = ([("a.x", f"c{i}", "copy", '{"a":1}') for i in range(1, 7)]
           + [("a.x", "c7", "new", '{"a":2}'), ("a.x", "c8", "my test", '{"a":3}'), ("a.x", "c9", "new", '{"a":4}'),
              ("b.x", "d1", "new", '{"a":1}'), ("b.x", "d2", "new", "{bad"), ("t.x", "e1", "test", '{"a":1}')])
# Room for three of these configurations in a payload.
MAX_CHARS = 450


@pytest.fixture(scope="module")
def tables(spark):
    configurations = spark.createDataFrame(
        [(c, "1_s", f"{comp}_s", "writer", name, text) for comp, c, name, text in CONFIGS],
        "config_id string, project_id string, component_key string, component_type string, config_name string, config_json string")
    jobs = spark.createDataFrame([(f"j{c}", c, f"2024-01-{28 - i:02}T00:00:00Z", "success") for i, (_, c, _, _) in enumerate(CONFIGS)],
                                 "job_id string, config_id string, job_start_at string, job_status string")
    config_rows = spark.createDataFrame([], "row_id string, config_id string, config_row_json string")
    return configurations, jobs, config_rows, Policy.from_table(
        spark.createDataFrame([("allow_stack", "s")], "list_name string, value string"))


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([("a.x",), ("b.x",), ("t.x",), ("none.x",)], "component_id string")


@pytest.mark.parametrize("n, expected", [
    (10, [("a.x", 1, "c1", 1), ("a.x", 2, "c7", 3), ("a.x", 3, "c9", 3)]),
    (2, [("a.x", 1, "c1", 1), ("a.x", 2, "c7", 3)]), (1, [("a.x", 1, "c1", 1)])])
def test_further_fetches_top_up(tables, targets, n, expected):
    samples, fetches = S.build_samples(targets, *tables, n=n, max_chars=MAX_CHARS)
    assert sorted((r.component_id, r.sample_no, r.config_id, r.fetch_no) for r in samples.collect()) == expected
    assert sorted((r.component_id, r.fetch_no, r.status, r.n_items) for r in fetches.collect()) == [
        ("a.x", i + 1, "ok", 3) for i in range(min(3, expected[-1][-1]))] + [("b.x", 1, "invalid_json", None), ("t.x", 1, "ok", 1)]


def test_texts_go_to_python_once(tables, targets, capsys):
    S.fetchable_items(targets, *tables).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_nothing_fits(tables, targets):
    samples, fetches = S.build_samples(targets, *tables, max_chars=50)
    assert samples.count() == 0
    assert {(r.component_id, r.status, r.n_items) for r in fetches.collect()} == {(c, "ok", 0) for c in ("a.x", "b.x", "t.x")}


def test_why_components_stay_pending(spark, tables, targets):
    ok = '{"component_id":"a.x","config_example":{"a":1},"config_row_example":{}}'
    schema = "doc_id long, run_id string, component_id string, attempt int, text string, generated_at string"
    failed = [(1, "r1", "a.x", 1, "{}", "2024-01-02"), (2, "r2", "a.x", 1, ok + "\n{bad", "2024-01-03"), (3, "r1", "t.x", 1, "", "2024-01-01")]
    samples, fetches = S.build_samples(targets, *tables, max_chars=MAX_CHARS)
    reasons = lambda docs: {r.component_id: (r.reason, r.doc_id, r.line_no) for r in S.stale_pending_components(
        targets, samples, fetches, spark.createDataFrame(docs, schema)).collect()}
    early = {"b.x": ("fetch_failed", None, None), "none.x": ("fetch_failed", None, None), "t.x": ("no_samples", None, None)}
    assert reasons(failed * 2) == early | {"a.x": ("invalid_json", 2, 2)}
    assert reasons(failed + [(4, "r3", "a.x", 1, ok, "2023-01-01")]) == early
    assert reasons(failed[2:]) == early


def series_by_hand(items, max_chars):
    """Fetches one after another, as the rule says: (status, items) for each."""
    used, out = set(), []
    while True:
        left, total, held, status = [i for i in items if i[0] not in used], 2, [], "ok"
        if not left:
            return out
        for config, row, cost in left:
            if cost is None:
                status = "invalid_json"
                break
            total += cost
            if total > max_chars:
                break
            held.append((config, row))
        out.append((status, None if status != "ok" else held))
        if status != "ok" or not held:
            return out
        used |= {c for c, _ in held}


@pytest.mark.parametrize("seed, max_chars", [(1, 700), (2, 700), (3, 5000), (4, 300)])
def test_series_equals_fetching_one_by_one(spark, seed, max_chars):
    """Components of one to 600 items made up for the test, some with several rows or unreadable texts."""
    rng = random.Random(seed)
    items, want = [], {}
    for c, n in enumerate([1, 5, 40, 300, 600, 600]):
        mine = []
        for i in range(n):
            if len(mine) < n:
                cost = lambda: None if rng.random() < 0.001 * c else rng.choice([56, 60, 90, 200, 290])
                mine += [(f"{c}-{i:04}", f"{k}", cost()) for k in range(rng.choice([1, 1, 1, 2, 9]))]
        items += [(f"comp{c}", *item, "2024-01-01T00:00:00Z") for item in mine]
        want[f"comp{c}"] = series_by_hand(mine, max_chars)
    table = spark.createDataFrame(items, "component_id string, config_id string, row_id string, cost int, job_start_at string")
    fetches, held = fetch_series(table.repartition(3), max_chars)
    got = {}
    for r in sorted(fetches.collect(), key=lambda r: r.fetch_no):
        got.setdefault(r.component_id, []).append((r.status, None if r.n_items is None else []))
        assert r.fetch_no == len(got[r.component_id])
    for r in sorted(held.collect(), key=lambda r: r.position):
        got[r.component_id][r.fetch_no - 1][1].append((r.config_id, r.row_id))
    assert got == want


def test_no_row_reads_all_that_follow(spark, capsys):
    items = spark.range(9).selectExpr("'c' AS component_id", "string(id) AS config_id", "id + 1 AS pos", "0L AS block", "100 * id + 100 AS upto", "100 AS cost")
    F_series.possible_fetches(items, 350).explain()
    starts = re.findall(r"specifiedwindowframe\(\w+, (\w+)", capsys.readouterr().out)
    assert starts and set(starts) == {"unboundedpreceding"}


def test_ten_thousand_copies_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(F_series, "shared_table", lambda df, name: rounds.append(name) or shared_table(df, name))
    table = spark.range(10_000).selectExpr("'c' AS component_id", "format_string('%05d', id) AS config_id", "CAST(NULL AS string) AS row_id",
                                           "'2024' AS job_start_at", "100 AS cost")
    fetches, _ = fetch_series(table, 350)
    assert fetches.count() == 3334 and rounds.count("jumps") == 12


def test_why_series_end(spark, tables, targets):
    counts = lambda n: {r.component_id: tuple(r)[1:] for r in S.fetch_counts(
        targets, *S.build_samples(targets, *tables, n=n, max_chars=MAX_CHARS), n=n).collect()}
    early = {"b.x": (0, 0, 0, "invalid_json"), "t.x": (1, 1, 0, "exhausted"), "none.x": (0, 0, 0, "exhausted")}
    assert counts(10) == early | {"a.x": (3, 9, 3, "exhausted")}
    assert counts(2) == early | {"a.x": (3, 9, 2, "complete")}
    samples, fetches = S.build_samples(targets, *tables, max_chars=50)
    assert {r.outcome for r in S.fetch_counts(targets, samples, fetches).collect() if r.component_id != "none.x"} == {"too_large"}
