"""Sample selection and sanitising against plain-Python versions of their rules."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
import pytest

from pyspark.sql import functions as F

from confsift import jobs
from confsift.functions import jsontree as J
from confsift.functions import udfs as U
from confsift.operators.items import ELIGIBLE_ITEMS_SQL
from confsift.operators.selection import with_profile
from confsift.operators.validate import validate_documents
from tests.conftest import duck, extract

TEST_NAME = re.compile(r"(?<![^\W\d_])(test|tmp|dummy)(?![^\W\d_])", re.I)


def _unique(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def loads(text):
    """The value with exact numbers, None for anything but one JSON value."""
    try:
        return json.loads(text, object_pairs_hook=_unique, parse_float=Decimal, parse_constant=lambda name: int(name))
    except (ValueError, RecursionError, TypeError):
        return None


def norm(v):
    """Hashable form equal for values equal as JSON."""
    if isinstance(v, dict):
        return ("o", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("a", tuple(norm(x) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return ("s", v)
    return ("n", Decimal(v))


def paths(v, prefix=None):
    out = set()
    if isinstance(v, dict) and v:
        for k, x in v.items():
            out |= paths(x, k if prefix is None else f"{prefix}.{k}")
    elif isinstance(v, list) and v:
        for x in v:
            out |= paths(x, (prefix or "") + "[]")
    else:
        out.add(prefix or "")
    return out


def content(v):
    if isinstance(v, dict):
        return any(content(x) for x in v.values())
    if isinstance(v, list):
        return any(content(x) for x in v)
    return v is not None and v != ""


class Pool:
    def __init__(self, name):
        path = extract(name)
        con = duck(path)
        self.items = con.sql(ELIGIBLE_ITEMS_SQL).df()
        cfg = con.sql("SELECT config_id, config_name, config_json FROM configurations").df().set_index("config_id")
        rows = con.sql("SELECT DISTINCT row_id, config_row_json FROM config_rows").df().set_index("row_id")
        self.name = cfg.config_name.to_dict()
        self.cfg = cfg.config_json.to_dict()
        self.row = rows.config_row_json.to_dict()
        self.requests = con.sql("SELECT * FROM fetch_requests").df()

    def row_text(self, row_id):
        return None if row_id is None or pd.isna(row_id) else self.row.get(row_id)

    def parsed(self):
        out = []
        for it in self.items.itertuples():
            c = loads(self.cfg[it.config_id])
            rt = self.row_text(it.row_id)
            r = {} if rt is None or rt == "" else loads(rt)
            if c is None and self.cfg[it.config_id].strip() != "null" or r is None and rt not in (None, "") and rt.strip() != "null":
                continue
            out.append((it, c, r))
        return out


def _row_id(v):
    return None if v is None or pd.isna(v) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pool(request):
    return request.param, Pool(request.param)


def test_test_names():
    for name, dropped in [("TEST copy", True), ("my-test_2", True), ("tmp load", True), ("Latest sales", False),
                          ("contests", False), ("dummy", True), ("test1", True), ("testing", False)]:
        assert bool(TEST_NAME.search(name)) == dropped, name


def test_selection_chain(spark, pool):
    name, p = pool
    path = extract(name)
    parsed = p.parsed()
    # drop_test_configs: every eligible item, name rule only
    exp_test = sorted(((it.component_id, it.config_id, _row_id(it.row_id)) for it in p.items.itertuples()
                       if p.name[it.config_id] is None or not TEST_NAME.search(p.name[it.config_id])), key=repr)
    got_test = sorted(((r.component_id, r.config_id, r.row_id) for r in jobs.drop_test_configs(spark, path).collect()),
                      key=repr)
    assert got_test == exp_test
    # drop_purposeless
    exp_purpose = sorted(((it.component_id, it.config_id, _row_id(it.row_id)) for it, c, r in parsed
                          if isinstance(c, dict) and c and (content(c) or content(r))), key=repr)
    got_purpose = sorted(((r.component_id, r.config_id, r.row_id) for r in jobs.drop_purposeless(spark, path).collect()),
                         key=repr)
    assert got_purpose == exp_purpose
    # drop_duplicate_configs
    groups = {}
    for it, c, r in parsed:
        groups.setdefault((it.component_id, norm(c), norm(r)), []).append(it)
    exp_dup = sorted(((g[0].component_id, min(g, key=lambda i: i.item_rank).config_id,
                       _row_id(min(g, key=lambda i: i.item_rank).row_id), min(i.item_rank for i in g), len(g))
                      for g in groups.values()), key=repr)
    got_dup = sorted(((r.component_id, r.config_id, r.row_id, r.item_rank, r.n_copies)
                      for r in jobs.drop_duplicate_configs(spark, path).collect()), key=repr)
    assert got_dup == exp_dup
    # diverse_order, top_samples
    cands = [(it, c, r) for it, c, r in parsed if isinstance(c, dict)]
    cands = [x for x in cands if p.name[x[0].config_id] is None or not TEST_NAME.search(p.name[x[0].config_id])]
    cands = [x for x in cands if x[1] and (content(x[1]) or content(x[2]))]
    best = {}
    for it, c, r in cands:
        k = (it.component_id, norm(c), norm(r))
        if k not in best or it.item_rank < best[k][0].item_rank:
            best[k] = (it, c, r)
    cands = list(best.values())
    shape = {it.config_id: tuple(sorted(paths(c))) for it, c, r in cands}
    support = {}
    for it, c, r in cands:
        support.setdefault((it.component_id, shape[it.config_id]), set()).add(it.config_id)
    by_comp = {}
    for it, c, r in cands:
        by_comp.setdefault(it.component_id, []).append(it)
    expected = []
    for comp, its in by_comp.items():
        pos = {}
        keyed = []
        for it in sorted(its, key=lambda i: i.item_rank):
            s = shape[it.config_id]
            pos[s] = pos.get(s, 0) + 1
            keyed.append((pos[s], -len(support[(comp, s)]), it.item_rank, it))
        for rank, (_, negsup, _, it) in enumerate(sorted(keyed, key=lambda k: k[:3]), 1):
            expected.append((comp, rank, it.config_id, _row_id(it.row_id), -negsup))
    got = sorted(((r.component_id, r.diverse_rank, r.config_id, r.row_id, r.support)
                  for r in jobs.diverse_order(spark, path).collect()), key=repr)
    assert got == sorted(expected, key=repr)
    top = sorted(((c, k, cid, rid) for c, k, cid, rid, _ in expected if k <= 10), key=repr)
    got_top = sorted(((r.component_id, r.sample_no, r.config_id, r.row_id)
                      for r in jobs.top_samples(spark, path).collect()), key=repr)
    assert got_top == top
    # top_up
    order = {}
    for c, k, cid, rid, _ in expected:
        order.setdefault(c, []).append((k, cid, rid))
    exp_up = []
    for rq in p.requests.itertuples():
        if not isinstance(rq.component_id, str) or not rq.component_id.strip():
            continue
        skip = set(rq.skip_config_ids) if isinstance(rq.skip_config_ids, (list, tuple)) or hasattr(
            rq.skip_config_ids, "tolist") else set()
        skip = {x for x in skip if isinstance(x, str)}
        cands_c = sorted(order.get(rq.component_id, []))
        used = len(skip & {cid for _, cid, _ in cands_c})
        need = max(0, 10 - used)
        fill = [(cid, rid) for _, cid, rid in cands_c if cid not in skip][:need]
        exp_up += [(rq.request_id, i, cid, rid) for i, (cid, rid) in enumerate(fill, 1)]
    got_up = sorted(((r.request_id, r.fill_no, r.config_id, r.row_id) for r in jobs.top_up(spark, path).collect()),
                    key=repr)
    assert got_up == sorted(exp_up, key=repr)


def test_shapes_and_paths(spark, pool):
    name, p = pool
    path = extract(name)
    configs = {}
    for it in p.items.itertuples():
        c = loads(p.cfg[it.config_id])
        if isinstance(c, dict):
            configs[it.config_id] = (it.component_id, c)
    shapes = {}
    for comp, c in configs.values():
        key = (comp, tuple(sorted(paths(c))))
        shapes[key] = shapes.get(key, 0) + 1
    got = {(r.component_id, tuple(r.shape)): r.n_configs for r in jobs.shape_support(spark, path).collect()}
    assert got == shapes
    counts = {}
    for comp, c in configs.values():
        for pth in paths(c):
            counts[(comp, pth)] = counts.get((comp, pth), 0) + 1
    exp = []
    comps = {}
    for (comp, pth), n in counts.items():
        comps.setdefault(comp, []).append((-n, pth))
    for comp, lst in comps.items():
        for i, (negn, pth) in enumerate(sorted(lst)[:20], 1):
            exp.append((comp, i, pth, -negn))
    got_paths = sorted(((r.component_id, r.rank, r.path, r.n_configs) for r in jobs.top_key_paths(spark, path).collect()),
                       key=repr)
    assert got_paths == sorted(exp, key=repr)


def test_rewrites_follow_rules(spark, pool):
    name, _ = pool
    path = extract(name)
    masked = {r.config_id: (r.masked_json, r.n_masked) for r in jobs.mask_marked_keys(spark, path).collect()}
    redacted = {r.config_id: (r.redacted_json, r.n_redacted) for r in jobs.redact_secrets(spark, path).collect()}
    collapsed = {r.config_id: r.collapsed_json for r in jobs.collapse_repeats(spark, path).collect()}
    assert masked.keys() == redacted.keys() == collapsed.keys()
    for cid, (m, n) in masked.items():
        v = J.parse(m)
        assert J.unmasked_marked(v) == 0
        again, n2 = J.mask_marked(v)
        assert J.compact(again) == m
        r, _ = redacted[cid]
        rv = J.parse(r)
        assert J.compact(J.redact(rv)[0]) == r
        assert not _leftover_secrets(rv), r
        c = J.parse(collapsed[cid])
        assert J.compact(J.collapse(c)) == collapsed[cid]


def _leftover_secrets(v):
    """Values that redaction should have replaced but did not."""
    if isinstance(v, J.Obj):
        bad = [k for k, x in v if J.secret_key(k) and x != J.REDACTED]
        return bad + [b for k, x in v if not k.startswith("#") and not J.secret_key(k) for b in _leftover_secrets(x)]
    if isinstance(v, list):
        return [b for x in v for b in _leftover_secrets(x)]
    if isinstance(v, str) and not isinstance(v, J.Num) and J.secret_value(v):
        return [v]
    return []


# Made-up configurations for the test; the secrets and names in them are not real.
REWRITE_CASES = [
    (J.mask_marked, '{"db":{"#password":"x"}}', '{"db":{"#password":"<secret>"}}'),
    (J.mask_marked, '{"#auth":{"a":1},"color":"#fff"}', '{"#auth":"<secret>","color":"#fff"}'),
    (lambda v: J.redact(J.mask_marked(v)[0]), '{"api_key":"x","primaryKey":["id"]}',
     '{"api_key":"<redacted>","primaryKey":["id"]}'),
    (lambda v: (J.collapse(v), 0), '{"columns":["a","b"],"tables":[]}', '{"columns":["a"],"tables":[]}'),
    (lambda v: (J.collapse(J.mask_marked(v)[0]), 0), '{"processors":{"after":[{"#t":"x"},{"n":[1,2]}]}}',
     '{"processors":{"after":[{"#t":"<secret>"},{"n":[1,2]}]}}'),
    (lambda v: (J.generic_names(v), 0), '{"user":"u123","company":"Acme"}', '{"user":"John Doe","company":"Company"}'),
]


@pytest.mark.parametrize("fn,text,expected", REWRITE_CASES)
def test_rewrite_vectors(fn, text, expected):
    assert J.compact(fn(J.parse(text))[0]) == expected


def test_training_records_pass_the_checker(spark):
    path = extract("sf0.01")
    recs = jobs.training_records(spark, path).collect()
    assert recs
    for r in recs:
        assert "`" not in r.record
        v = json.loads(r.record)
        assert v["component_id"] == r.component_id
    table = spark.createDataFrame([(i, r.record) for i, r in enumerate(recs)], "doc_id long, text string")
    assert validate_documents(table).where("not is_valid").count() == 0


# Deliberately odd values: half a character, deep nesting, a huge exponent, long numbers, empty keys.
ODD_VALUES = ['{"a":"\\ud800","#k":1}', '{"a":' * 900 + "1" + "}" * 900, '{"n":1e1000000}', '{"n":' + "7" * 1500 + "}",
              '{"n":12345678901234567890123456789012345}', '{"n":12345678901234567890123456789012346.0}', '{"":{"a":1}}']


def test_no_value_ends_a_job(spark):
    table = spark.createDataFrame(list(enumerate(ODD_VALUES)), "id long, text string")
    out = table.select("id", U.is_json_text(F.col("text")).alias("ok"), U.mask_json("text").alias("m"), U.sanitize_json("text").alias("s"),
                       U.config_profile("text").alias("p"), U.item_profile("text", F.lit(None).cast("string")).alias("i"),
                       U.fetch_item_text("text", F.lit(None).cast("string"), F.lit(None).cast("string")).alias("f"), U.json_leaf_tokens("text").alias("t"))
    got = {r.id: r for r in out.collect()}
    assert all(r.ok and r.m.json and r.s and r.f and r.t for r in got.values())
    assert got[0].m.json == '{"a":"\\ud800","#k":"<secret>"}'
    assert got[6].p.paths == [".a"]
    assert len({r.i.fingerprint for r in got.values()}) == len(ODD_VALUES)
    assert J.number("1.50e1") == J.number("15") == J.number("0.15E+2") != J.number("-15")


# Hosts and addresses made up for the test.
@pytest.mark.parametrize("text,expected", [
    ("postgres://admin@db-internal:5432/sales", "postgres://user@example.com:5432/sales"),
    ("jdbc:mysql://10.1.2.3:3306/x", "jdbc:mysql://example.com:3306/x"), ("ask 10.1.2.3 or a.b@corp.example.org", "ask 192.0.2.1 or john.doe@example.com"),
    ("http://[2001:db8::1]/a", "http://example.com/a"), ("https://intranet/wiki", "https://example.com/wiki")])
def test_no_host_stays(text, expected):
    assert J.generic_string(text) == expected


def test_an_item_is_profiled_once(spark, capsys):
    items = spark.range(3).selectExpr("'{}' as config_json", "string(id) as config_row_json")
    with_profile(items).where("profile.is_object").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_python_tasks_grow_with_the_data(spark):
    tasks = lambda n: U.spread(spark.range(n).select(F.repeat(F.sha2(F.col("id").cast("string"), 512), 8).alias("t"))).rdd.getNumPartitions()
    assert tasks(10) < tasks(40_000)
