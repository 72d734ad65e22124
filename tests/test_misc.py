"""Snapshots, similarity, estimates, ordinals and JSON printing."""

from __future__ import annotations

import itertools
import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from confsift import jobs
from confsift.functions import jsontree as J
from confsift.functions.telling import word_owners
from confsift.operators import selection
from confsift.operators.ordinal import number_rows, top_within
from confsift.policy import Policy, like_to_regex
from confsift.sources.tables import load_tables
from tests.conftest import duck, extract, rows


def test_similarity_against_all_pairs(spark):
    path = extract("sf0.01")
    t = load_tables(spark, path)
    cfgs = selection.distinct_object_configs(t.configurations, t.jobs, Policy.from_table(t.policy_lists))
    by = {}
    for r in cfgs.select("component_id", "config_id", "config_json").collect():
        by.setdefault(r.component_id, []).append((r.config_id, J.parse(r.config_json)))
    exp_groups, exp_pairs = {}, set()
    for comp, lst in by.items():
        paths = {i: J.leaf_paths(v) for i, v in lst}
        toks = {i: J.leaf_tokens(v) for i, v in lst}
        parent = {i: i for i, _ in lst}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in itertools.combinations(sorted(i for i, _ in lst), 2):
            if len(paths[a] & paths[b]) * 5 >= 4 * len(paths[a] | paths[b]):
                parent[find(a)] = find(b)
            if len(toks[a] & toks[b]) * 10 >= 9 * len(toks[a] | toks[b]):
                exp_pairs.add((comp, a, b))
        members = {}
        for i, _ in lst:
            members.setdefault(find(i), []).append(i)
        for m in members.values():
            for i in m:
                exp_groups[i] = (comp, min(m), len(m))
    got = {r.config_id: (r.component_id, r.group_id, r.group_size)
           for r in jobs.similar_config_groups(spark, path).collect()}
    assert got == exp_groups
    pairs = {(r.component_id, r.config_id_a, r.config_id_b) for r in jobs.near_duplicate_configs(spark, path).collect()}
    assert pairs == exp_pairs


def test_estimates_within_bounds(spark):
    path = extract("sf0.01")
    exact = {}
    for r in jobs.shape_support(spark, path).collect():
        exact[r.component_id] = exact.get(r.component_id, 0) + 1
    est = {r.component_id: r.n_shapes for r in jobs.approx_shape_counts(spark, path).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    con = duck(path)
    runs = dict(con.sql("""SELECT replace(c.component_key, '_' || split_part(c.project_id, '_', 2), ''),
                                  count(DISTINCT j.job_id)
                           FROM jobs j JOIN configurations c USING (config_id) GROUP BY 1""").fetchall())
    n_all = sum(runs.values())
    top = {r.component_id: r.n_runs for r in jobs.approx_top_components_by_runs(spark, path).collect()}
    assert len(top) == 20
    assert all(abs(top[c] - runs[c]) <= 0.005 * n_all for c in top)
    twentieth = sorted(runs.values(), reverse=True)[19]
    assert all(c in top for c, n in runs.items() if n > twentieth + 0.01 * n_all)
    costs = {}
    for r in jobs.item_costs(spark, path).where("parse_ok").collect():
        costs[(r.config_id, r.row_id)] = r.cost
    comp = {(r.config_id, r.row_id): r.component_id for r in jobs.eligible_items(spark, path).collect()}
    by = {}
    for k, c in costs.items():
        by.setdefault(comp[k], []).append(c)
    for r in jobs.approx_item_cost_quantiles(spark, path).collect():
        v = sorted(by[r.component_id])
        assert r.n_items == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            pos = math.ceil(q * len(v)) - 1
            tol = max(1, int(0.01 * len(v)))
            assert v[max(0, pos - tol)] <= got <= v[min(len(v) - 1, pos + tol)]


def test_ordinals_equal_window_numbers_under_skew(spark):
    rnd = random.Random(7)
    data = [(("hot" if rnd.random() < 0.4 else f"g{rnd.randrange(30)}") if rnd.random() > 0.02 else None,
             rnd.randrange(50), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v int, k string").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = number_rows(df, ["g"], order, "n", partitions=11)
    assert rows(got) == rows(expected)
    top = top_within(df, ["g"], order, 5, "n", ["k"], buckets=4)
    assert rows(top) == rows(expected.where("n <= 5"))
    for parts in (3, 5, 9):
        glob = number_rows(df, [], [F.col("k").asc()], "n", partitions=parts)
        assert sorted(r.n for r in glob.collect()) == list(range(1, 3001))
        assert rows(number_rows(df, ["g"], order, "n", partitions=parts)) == rows(expected)


def test_like_translation():
    import re
    for pattern, text, hit in [("orbi-test%", "ORBI-Test.runner", True), ("orbi-test%", "orbi-tes", False),
                               ("a_c", "abc", True), ("a\\%c", "a%c", True), ("a\\%c", "abc", False),
                               ("x.y%", "xzy", False)]:
        assert bool(re.fullmatch(like_to_regex(pattern), text, re.I | re.S)) == hit, (pattern, text)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**20, 10**20) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=5), children, max_size=4),
    max_leaves=20)


@settings(max_examples=300, deadline=None)
@given(json_values)
def test_printing_matches_python_json(value):
    text = json.dumps(value)
    parsed = J.parse(text)
    assert J.pretty(parsed) == json.dumps(value, indent=2)
    assert J.compact(parsed) == json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    assert J.parse(J.compact(parsed)) is not J.MISSING


@settings(max_examples=300, deadline=None)
@given(json_values)
def test_sanitising_is_idempotent(value):
    v = J.parse(json.dumps({"cfg": value, "#secret": value, "password": value}))
    once = J.sanitize(v)
    assert J.compact(J.sanitize(once)) == J.compact(once)
    assert J.unmasked_marked(once) == 0


def test_snapshot_gives_the_payloads_of_the_warehouse(spark):
    name = "sf0.01"
    got = jobs.snapshot_payloads(spark, extract(name)).collect()
    assert sorted(r.position for r in got) == list(range(1, len(got) + 1))
    expected = {r.component_id: (r.status, r.n_items, r.payload) for r in jobs.fetch_all_payloads(spark, extract(name)).collect()}
    assert {r.component_id: (r.status, r.n_items, r.payload) for r in got} == expected


def test_words_are_folded_before_they_leave_a_worker():
    """Texts made up for the test: a stretch of texts gives each word once, with its lowest and highest project."""
    texts = ['{"k": "alpha beta", "other": ["beta", 7]}', '{"k": "\u00e9t\u00e9 beta"}', "{broken", '"alpha"'] * 100
    batch = pa.RecordBatch.from_pydict({"project_id": ["p2", "p1", "p0", "p2"] * 100, "text": texts})
    rows = [tuple(r.values()) for b in word_owners(iter([batch])) for r in b.to_pylist()]
    assert sorted(rows) == [("alpha", "p2", "p2"), ("beta", "p1", "p2"), ("\u00e9t\u00e9", "p1", "p1")]
