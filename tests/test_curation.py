"""Neutral words and covering samples, on configurations made up for the tests."""

from __future__ import annotations

import json
import random

from confsift import jobs
from confsift.functions import jsontree as J
from confsift.functions.telling import WORD
from confsift.operators.anonymous import anonymous_items, telling_words
from confsift.operators.covering import covering_samples
from confsift.operators.sanitize import GENERIC_WORDS
from confsift.sources.tables import load_tables
from tests.conftest import extract

CONFIGS = "config_id string, project_id string, config_json string"
ROWS = "row_id string, config_id string, config_row_json string"


def test_words_of_one_project_get_neutral_names(spark):
    configs = [("c1", "p1", '{"Zorblat":"Zorblat main_table","n": 1.50,"#k":"Hidden","x":["Zorblat-Quix","zorblat",""],"password":"Quix","s":"<secret>"}'),
               ("c2", "p2", '{"a":"main table <secret>","b":"é ü"}'), ("c3", None, '{"a":"Zorblat"}'), ("c4", "p1", "{bad"), ("c5", "p1", '"Quix"')]
    rows = [("r1", "c1", '{"t":"Kwerty, Zorblat"}'), ("r2", "c1", ""), ("r3", "gone", '{"a":"main"}')]
    configurations, config_rows = spark.createDataFrame(configs, CONFIGS), spark.createDataFrame(rows, ROWS)
    telling = telling_words(configurations, config_rows)
    assert {r.word for r in telling.collect()} == {"Zorblat", "Quix", "zorblat", "Kwerty", "Hidden", "é", "ü"}
    items = configurations.join(config_rows, "config_id", "left")
    found = {(r.config_id, r.row_id): (r.safe_config, r.safe_row, r.n_words) for r in anonymous_items(items, telling).collect()}
    safe = '{"Zorblat":"Company main_table","n":1.50,"#k":"<secret>","x":["Company-Company2","Company3",""],"password":"<redacted>","s":"<secret>"}'
    assert found == {("c1", "r1"): (safe, '{"t":"Company4, Company"}', 4), ("c1", "r2"): (safe, None, 3),
                     ("c2", None): ('{"a":"main table <secret>","b":"Company Company2"}', None, 2), ("c3", None): ('{"a":"Company"}', None, 1),
                     ("c5", None): ('"Company"', None, 1)}


def test_repeated_items_and_those_without_ids_keep_their_rows(spark):
    telling = spark.createDataFrame([("Zorblat",), ("Quix",)], "word string")
    items = [("c1", "r1", '{"a":"Zorblat"}', '{"b":"Quix"}')] * 2 + [("c1", "r2", '{"a":"Zorblat"}', None), ("c1", None, '{"a":"Zorblat"}', None)]
    items += [(None, "r1", '{"a":"Zorblat"}', '{"b":"Quix"}'), ("c2", "r3", None, "{}"), ("c3", "r4", "{}", "{bad")]
    table = spark.createDataFrame(items, "config_id string, row_id string, config_json string, config_row_json string")
    found = sorted(((r.config_id, r.row_id, r.safe_config, r.safe_row, r.n_words) for r in anonymous_items(table, telling).collect()), key=str)
    safe = '{"a":"Company"}'
    assert found == sorted([("c1", "r1", safe, '{"b":"Company2"}', 2)] * 2 + [("c1", "r2", safe, None, 1), ("c1", None, safe, None, 1)]
                           + [(None, "r1", '{"a":"Zorblat"}', '{"b":"Company"}', 1)], key=str)


def test_items_move_once_to_meet_their_words(spark):
    result = jobs.anonymous_items(spark, extract("sf0.001"))
    assert not [f for f in result.inputFiles() if "/configurations.parquet" in f or "/jobs.parquet" in f]
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1


def test_samples_cover_most_settings(spark):
    rng = random.Random(6)
    items, paths = [], {}
    for component in ("a", None):
        for i in range(40):
            keys = rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 5))
            of_row = rng.sample("abcxyz", rng.randint(0, 2))
            items.append((component, f"{component}{i:02}", f"r{component}{i}", "2024", json.dumps(dict.fromkeys(keys, i)), json.dumps(dict.fromkeys(of_row, 1))))
            paths.setdefault(component, []).append((f"{component}{i:02}", set(keys) | {k + "row" for k in of_row}))
    want = set()
    for component, cands in paths.items():
        hidden = set().union(*[p for _, p in cands])
        for number in range(1, 11):
            config, shown = max(cands, key=lambda c: len(c[1] & hidden))  # the first of the best, as candidates are in order
            if shown & hidden:
                want.add((component, number, config, len(shown & hidden), len(hidden - shown)))
            hidden -= shown
    table = spark.createDataFrame(items, "component_id string, config_id string, row_id string, job_start_at string, config_json string, config_row_json string")
    found = covering_samples(table.drop("config_json", "config_row_json"), table.select("config_id", "config_json"),
                             table.select("row_id", "config_id", "config_row_json"))
    assert {(r.component_id, r.sample_no, r.config_id, r.n_new, r.n_left) for r in found.collect()} == want


def test_only_samples_are_sanitised(spark):
    result = jobs.sanitize_configs(spark, extract("sf0.001"))
    assert not [f for f in result.inputFiles() if "/configurations.parquet" in f]


def test_sanitised_samples_hold_no_word_of_one_project(spark):
    folder = extract("sf0.001")
    t = load_tables(spark, folder)
    telling = {r.word for r in telling_words(t.configurations, t.config_rows).collect()} - set(GENERIC_WORDS) - {"Company"}
    rows = jobs.sanitize_configs(spark, folder).collect()
    texts = [s for r in rows for text in (r.config_example, r.config_row_example) for s in J.string_values(J.parse(text))]
    assert len(rows) > 20 and telling and not telling & {w for s in texts for w in WORD.findall(s)}
