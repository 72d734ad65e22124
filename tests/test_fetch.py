"""Properties of budgeted payloads: they fit, the next item would not, and values are as stored."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from confsift import jobs
from confsift.functions import jsontree as J
from confsift.operators import payload as P
from confsift.operators.items import ELIGIBLE_ITEMS_SQL
from tests.conftest import duck, extract, rows


def _skip_list(v):
    if v is None or not hasattr(v, "__iter__") or isinstance(v, str):
        return set()
    return {x for x in v if isinstance(x, str)}


@pytest.mark.parametrize("name,max_chars", [("sf0.01", 100_000), ("odd", 3_000)])
def test_payload_is_the_longest_that_fits(spark, name, max_chars):
    path = extract(name)
    con = duck(path)
    items = con.sql(ELIGIBLE_ITEMS_SQL).df()
    cfg = con.sql("SELECT config_id, config_json FROM configurations").df().set_index("config_id").config_json.to_dict()
    t = jobs.load_tables(spark, path)
    its = jobs.items.eligible_item_rows(t.configurations, t.jobs, t.config_rows, jobs.Policy.from_table(t.policy_lists))
    got = {r.request_id: r for r in P.fetch_payloads(t.fetch_requests, its, t.configurations, t.config_rows, max_chars).collect()}
    costs = P.item_costs(t.configurations, t.jobs, t.config_rows, jobs.Policy.from_table(t.policy_lists))
    cost = {(r.config_id, r.row_id): r.cost for r in costs.select("config_id", "row_id", "cost").collect()}
    reqs = con.sql("SELECT * FROM fetch_requests").df()
    assert len(got) == len(reqs)
    for r in reqs.itertuples():
        res, cid = got[r.request_id], r.component_id if isinstance(r.component_id, str) else ""
        wanted = items[(items.component_id == cid) & ~items.config_id.isin(_skip_list(r.skip_config_ids))].sort_values("item_rank")
        assert (res.status == "bad_request") == (not cid.strip())
        assert (res.status == "not_found") == (bool(cid.strip()) and wanted.empty)
        if res.status == "ok":
            values = json.loads(res.payload)
            assert len(values) == res.n_items and len(res.payload) <= max_chars
            assert [v["config_json"] for v in values] == [json.loads(cfg[c]) for c in wanted.config_id[:len(values)]]
            if len(wanted) > len(values):
                n = wanted.iloc[len(values)]
                more = cost[(n.config_id, n.row_id if isinstance(n.row_id, str) else None)]
                assert more is None or len(res.payload) + more > max_chars


def test_budget_vectors(spark):
    """Costs 200, 200 with budgets 402 and 401; 200, 800, 200 with 600; 800 with 600."""
    empty = J.item_text('{"a":""}', None, None)
    base = len(empty) + 2 * empty.count("\n") + 4

    def payload_for(costs, budget):
        # Items of a chosen cost: a configuration with one string of the right length.
        cfgs = [(f"c{i}", '{"a":"' + "x" * (c - base) + '"}') for i, c in enumerate(costs)]
        conf = spark.createDataFrame(cfgs, "config_id string, config_json string")
        its = spark.createDataFrame([("k", cid, None, None) for cid, _ in cfgs],
                                    "component_id string, config_id string, row_id string, job_start_at string")
        rows = spark.createDataFrame([], "row_id string, config_id string, config_row_json string")
        reqs = spark.createDataFrame([(1, "k", None)],
                                     "request_id long, component_id string, skip_config_ids array<string>").coalesce(1)
        r = P.fetch_payloads(reqs, its, conf, rows, budget).collect()[0]
        return r.status, r.n_items, (len(r.payload) if r.payload is not None else None)

    assert payload_for([200, 200], 402) == ("ok", 2, 402)
    assert payload_for([200, 200], 401) == ("ok", 1, 202)
    assert payload_for([200, 800, 200], 600) == ("ok", 1, 202)
    assert payload_for([800], 600) == ("ok", 0, 2)


def test_overflow_components_match_budget_report(spark):
    path = extract("sf0.01")
    small = 3_000
    t = jobs.load_tables(spark, path)
    its = jobs.items.eligible_item_rows(t.configurations, t.jobs, t.config_rows, jobs.Policy.from_table(t.policy_lists))
    report = P.payload_budget_report(its, t.configurations, t.config_rows, small)
    empty = {r.component_id for r in report.where("status = 'ok' AND n_kept = 0").collect()}
    over = P.payload_overflow_components(its, t.configurations, t.config_rows, small).collect()
    assert {r.component_id for r in over} == empty
    assert all(r.array_chars > small for r in over)


def test_budget_report_has_items_without_a_usable_id(spark):
    """Items made up for the test."""
    configs = spark.createDataFrame([(c, '{"a":1}') for c in "abcd"], "config_id string, config_json string")
    items = spark.createDataFrame([(None, "a", None, None), (None, "b", None, None), (" ", "c", None, None), ("k", "d", None, None)],
                                  "component_id string, config_id string, row_id string, job_start_at string")
    rows = spark.createDataFrame([], "row_id string, config_id string, config_row_json string")
    found = {r.component_id: (r.n_items, r.status, r.n_kept) for r in P.payload_budget_report(items, configs, rows).collect()}
    assert found == {None: (2, "bad_request", None), " ": (1, "bad_request", None), "k": (1, "ok", 1)}


def test_only_items_that_may_fit_are_printed(spark):
    """Costs are never below their bounds, and most items of a large component are left out early. Texts made up for the test."""
    texts = ['{"a": 1}', ' {"\\u0061\\/b":\t[1,\n2.50, "x y\\n\\\\/"]} ', '"\\ud83d\\ude00é"', "0", None, "", '{"k":"' + "v" * 900 + '"}']
    rows = [(f"c{i}", t or "1", t) for i, t in enumerate(texts)]
    bounds = spark.createDataFrame(rows, "id string, config_json string, config_row_json string").select(
        P.least_chars(F.col("config_json")).alias("c"), P.least_chars(F.col("config_row_json")).alias("r"), "config_json", "config_row_json").collect()
    for r in bounds:
        printed = J.item_text(r.config_json, r.config_row_json, None)
        assert r.c + r.r + P.MIN_ITEM_COST - 2 <= len(printed) + 2 * printed.count("\n") + 4
    configs = spark.range(300).selectExpr("format_string('c%03d', id) AS config_id", "concat('{\"k\":\"', repeat('v', 900), '\"}') AS config_json")
    ranked = configs.selectExpr("'k' AS component_id", "config_id", "CAST(NULL AS string) AS row_id", "CAST(substring(config_id, 2) AS int) + 1 AS item_rank")
    targets = spark.createDataFrame([(1, "k")], "request_id long, component_id string")
    none = spark.createDataFrame([], "row_id string, config_id string, config_row_json string")
    skips = spark.createDataFrame([(1, "c000"), (1, "c001"), (1, "c299")], "request_id long, config_id string")
    assert P.within_reach(ranked, "request_id", targets, None, configs, none, 5000).count() == 6
    assert P.within_reach(ranked, "request_id", targets, skips, configs, none, 5000).count() == 9


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_requested_items_equal_their_sql(spark, name):
    folder = extract(name)
    assert rows(jobs.requested_items(spark, folder)) == sorted(duck(folder).execute(P.REQUESTED_ITEMS_SQL).fetchall(), key=repr)


def test_requested_items_of_a_popular_component_are_shared_by_tasks(spark, capsys):
    """Many requests for one component with many items, made up for the test: no task makes half of the result, and no
    shuffle carries it."""
    ranked = spark.range(1, 30_001, 1, 1).selectExpr("'k' AS component_id", "CAST(id AS int) AS item_rank",
                                               "CONCAT('c', CAST((id - 1) DIV 2 AS int)) AS config_id", "CONCAT('r', id) AS row_id")
    skips = [None, [], ["c0", "c1", "c1", "x"], ["c14999"], ["c3", "c499", "c500", "c9000"]]
    requests = spark.createDataFrame([(i, "k", skips[i % 5]) for i in range(40)], "request_id long, component_id string, skip_config_ids array<string>").coalesce(1)
    found = P.requested_items(requests, ranked)
    found.explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput[^:]*: (.*)", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "request_id" in columns and "row_id" in columns]
    found = found.cache()
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) < sum(tasks) / 2
    for i in range(5):
        kept = [(f"c{j // 2}", f"r{j + 1}") for j in range(30_000) if f"c{j // 2}" not in set(skips[i] or [])]
        own = found.where(F.col("request_id") == i).orderBy("position").collect()
        assert [(r.position, r.config_id, r.row_id) for r in own] == [(n, *item) for n, item in enumerate(kept, 1)]
    found.unpersist()
