"""The output checker, attempt choice and example pages against plain-Python versions."""

from __future__ import annotations

import pandas as pd
import pytest

from confsift import jobs
from confsift.functions.udfs import is_json_text
from confsift.operators import attempts as A
from confsift.operators import examples as E
from confsift.operators import validate as V
from tests.conftest import extract, rows

def _attempts(name):
    return pd.read_parquet(f"{extract(name)}/attempts.parquet").drop_duplicates("doc_id")


# Made-up documents for the test, several deliberately broken.
CHECKER_CASES = [
    ("", "empty", None), (" \t\n\x1c", "empty", None), ("```jsonl\n```", "no_lines", None),
    ('{"component_id":"c","config_example":{"a":"```"},"config_row_example":{}}', "no_lines", None),
    ('```jsonl\r\n{"component_id":"c","config_example":{"a":1},"config_row_example":{}}\r\n\r\n```', "ok", None),
    ('```\n\n{"component_id":"c","config_example":{"a":1},"config_row_example":{}}\n{bad', "invalid_json", 2),
    ('{"component_id":"c","config_example":{"a":1},"config_row_example":{}} junk', "invalid_json", 1),
    ('{}\n{bad', "missing_fields", 1), ("[1]", "missing_fields", 1), ("3", "missing_fields", 1),
    ("null", "missing_fields", 1),
    ('{"component_id":"c","config_example":{"a":1},"config_row_example":null,"x":1}', "ok", None),
    ('{"component_id":7,"config_example":{"a":1},"config_row_example":{}}', "bad_component_id", 1),
    ('{"component_id":" ","config_example":{"a":1},"config_row_example":{}}', "bad_component_id", 1),
    ('{"component_id":"c","config_example":"{\\"a\\":1}","config_row_example":{}}', "bad_config_example", 1),
    ('{"component_id":"c","config_example":{},"config_row_example":{}}', "bad_config_example", 1),
    ('{"component_id":"c","component_id":"d","config_example":{"a":1},"config_row_example":{}}', "invalid_json", 1),
    ('{"component_id":"c","config_example":{"a":NaN},"config_row_example":{}}', "invalid_json", 1),
    ("{'component_id':'c','config_example':{'a':1},'config_row_example':{}}", "invalid_json", 1),
    ('{"component_id":"c","config_example":{"a":' + "7" * 1_001 + '},"config_row_example":{}}', "ok", None),
    ('{"component_id":"c","config_example":{"a":"' + "x" * 21_000_000 + '"},"config_row_example":{}}', "ok", None),
]


def test_checker_vectors(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CHECKER_CASES)], "doc_id long, text string")
    got = {r.doc_id: (r.status, r.line_no) for r in V.validate_documents(df).collect()}
    for i, (text, status, line_no) in enumerate(CHECKER_CASES):
        assert got[i] == (status, line_no), text[:200]


def test_choose_attempts_vectors(spark):
    # Made-up attempts for the test; "bad" and "x" are deliberately not JSON.
    ok = '{"component_id":"c","config_example":{"a":1},"config_row_example":{}}'
    data = [(1, "r", "c", 1, "bad"), (2, "r", "c", 2, ok), (3, "r", "c", 3, ok),
            (4, "s", "c", 1, "x"), (5, "s", "c", 2, "x"), (6, "s", "c", 3, "x"), (7, "s", "c", 4, "x"),
            (8, "s", "c", 5, "x"), (9, "s", "c", 6, ok), (10, "t", "c", 7, ok), (11, "u", None, 1, ok)]
    df = spark.createDataFrame(data, "doc_id long, run_id string, component_id string, attempt int, text string")
    got = rows(A.choose_attempts(df), ["run_id", "chosen_attempt", "doc_id", "is_valid"])
    assert got == [("r", 2, 2, True), ("s", 5, 8, False)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_choice_follows_the_verdicts(spark, name):
    docs = _attempts(name)
    valid = {r.doc_id for r in jobs.validate_documents(spark, extract(name)).where("is_valid").collect()}
    docs = docs[docs.component_id.notna() & docs.attempt.between(1, 5)]
    expected = {}
    for (run, comp), g in docs.groupby(["run_id", "component_id"]):
        tries = sorted(zip(g.attempt, g.doc_id))
        good = [t for t in tries if t[1] in valid]
        expected[(run, comp)] = (*(good[0] if good else tries[-1]), bool(good))
    got = {(r.run_id, r.component_id): (r.chosen_attempt, r.doc_id, r.is_valid)
           for r in A.choose_attempts(spark.read.parquet(f"{extract(name)}/attempts.parquet")).collect()}
    assert got == expected


# Made-up files for the test: the first has a fence, an unreadable line and a record without a row.
FILES = [
    ("sample_data_ex.db.jsonl", '```jsonl\n{"component_id":"ex.db","config_example":{"a":[1,{"é":1.50}]},"config_row_example":{"t":"x"}}\n'
     'oops\n{"component_id":"other","config_example":{},"config_row_example":{}}\r\n```'),
    ("sample_data_wr.x.jsonl", '{"config_example":{"k":null}}'),
    ("sample_data_wr.x.jsonl\n", '{"config_example":{}}'), ("sample_data_empty.jsonl", ""), ("wr.x.md", "text"),
]

PAGES = {
    "ex.db": """Below are samples how ex.db can be configured

The component configuration always consists of a configuration and configuration row, you need to create both.

Configuration Example 1
````
{
  "a": [
    1,
    {
      "\\u00e9": 1.50
    }
  ]
}
```

Configuration Row Example 1
````
{
  "t": "x"
}
```

Configuration Example 2
````
{}
```

""",
    "wr.x": """Below are samples how wr.x can be configured

Configuration Example 1
````
{
  "k": null
}
```

""",
    "empty": "Below are samples how empty can be configured\n\n",
}


def _files(spark):
    return spark.createDataFrame(FILES, "file_name string, body string")


def test_pages(spark):
    got = {r.component_id: r.markdown for r in E.render_example_pages(_files(spark)).collect()}
    assert got == PAGES


def test_records_and_audit(spark, tmp_path):
    _files(spark).write.parquet(str(tmp_path / "example_files.parquet"))
    assert rows(jobs.read_examples(spark, str(tmp_path))) == sorted([
        ("ex.db", 1, '{"a":[1,{"é":1.50}]}', '{"t":"x"}'), ("ex.db", 2, "{}", "{}"), ("wr.x", 1, '{"k":null}', None)], key=repr)
    audit = {r.file_name: (r.component_id, r.status, r.line_no, r.n_records, r.n_foreign)
             for r in jobs.example_file_audit(spark, str(tmp_path)).collect()}
    assert audit["sample_data_ex.db.jsonl"] == ("ex.db", "invalid_json", 2, 2, 1)
    assert audit["sample_data_wr.x.jsonl"] == ("wr.x", "missing_fields", 1, 1, 0)
    assert audit["sample_data_empty.jsonl"] == ("empty", "empty", None, 0, 0)
    assert audit["wr.x.md"][0] is None


@pytest.mark.parametrize("key, value, status", [("k" * 60_000, "1", "ok"), ("k\\n\\u00e9" * 10_000, '"v"', "ok"), ("k" * 60_000, "1x", "invalid_json"),
                                                ("k\\x" * 30_000, "1", "invalid_json"), ("k", '"' + "v: " * 30_000 + '"', "ok")])
def test_keys_of_any_length(spark, key, value, status):
    """Records made up for the test; the last of two equal keys is always refused."""
    record = lambda more: '{"component_id":"c","config_example":{"%s":%s%s},"config_row_example":{}}' % (key, value, more)
    docs = spark.createDataFrame([(1, record("")), (2, record(f',"{key}": {value}'))], "doc_id long, text string")
    found = {r.doc_id: r.status for r in V.validate_documents(docs).collect()}
    assert found == {1: status, 2: "invalid_json"}
    assert {r.ok for r in docs.where("doc_id = 1").select(is_json_text("text").alias("ok")).collect()} == {status == "ok"}
