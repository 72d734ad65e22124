"""Texts rearranged to fill in a middle, against a plain version; rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from confsift.llm import fill_in_middle as fim

TEXTS = [None, "", " ", "one", "  one two\n", "has <S> in it", "\U0001f600 é́ \x1c中文 x\x85y", "a" * 5000, " \t".join("word" + str(i) for i in range(9000))]


def plain(doc_id, text):
    """The same by slicing a list of the units."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_at_the_drawn_ranks(spark):
    rng = random.Random(3)
    texts = TEXTS * 6 + ["".join(rng.choices("ab <P>\n\x1cé", k=rng.randint(0, 40))) for _ in range(200)]
    rows = [(i, t, 7, "kept") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, n long, output string")
    out = fim.fill_in_middle(table)
    assert out.columns == table.columns + ["fim"]
    found = out.select("*", fim.restore(out["fim.output"], out["fim.form"]).alias("restored")).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert tuple(r.fim) == plain(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "") and (r.n, r.output) == (7, "kept")
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("n", [0, 1, 31, 32, 33, 5000])
def test_skip_list_finds_every_rank(n):
    rng = np.random.default_rng(n)
    widths = rng.integers(1, 9, n)
    units = fim.UnitList(widths, rng.random)
    sums = [0, *np.cumsum(widths).tolist()]
    assert [units.width_before(k) for k in range(n + 1)] == sums
    assert n < 100 or len(units.lanes) > 2


def test_empty_table_and_unnamed_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    r = fim.fill_in_middle(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).first()
    assert r.fim.n == 2
