"""Near copies against a comparison of all pairs; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from confsift.llm import near_copies as nc

ODD = [None, "", " \t\n", "a", "A", "a b c d", "a b c d e", "A B c d e", "é\x1cx 中文", "中文"]


def variants(rng, n_base, copies, length, changes):
    words = [f"w{i}" for i in range(5000)]
    out = []
    for _ in range(n_base):
        base = rng.choices(words, k=length)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, changes)):
                text[rng.randrange(length)] = rng.choice(words)
            out.append(" ".join(text))
    return out


def groups_by_all_pairs(texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = list(map(shingles, texts))
    top = list(range(len(texts)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                top[y] = x
    return [len(s) for s in sets], [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("limits", [{}, {"NODE": 8, "LEVELS": 2, "CLUSTER": 12}])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, limits):
    """Also with limits so low that nodes branch to the last level and clusters are confirmed in parts."""
    for name, value in limits.items():
        monkeypatch.setattr(nc, name, value)
    rng = random.Random(1)
    texts = ODD + variants(rng, 20, 4, 150, 6) + variants(rng, 1, 60, 120, 3) + ["word " * 50_000]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, row string")
    found = {r.doc_id: r for r in nc.near_copy_groups(table.union(table.where("doc_id = 3"))).collect()}
    sizes, groups = groups_by_all_pairs(texts)
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert [found[i].component_id for i in range(len(texts))] == groups
    assert 30 < len(set(groups)) < len(texts) - 40


def test_large_crowd_loses_no_link(spark, monkeypatch):
    """Texts of one form, too different to be linked, stay together in every node; each has one near copy."""
    for name, value in {"NODE": 8, "LEVELS": 1, "CLUSTER": 40}.items():
        monkeypatch.setattr(nc, name, value)
    rng = random.Random(2)
    form = [f"f{i}" for i in range(100)]
    texts = []
    for i in range(150):
        text = form + [f"own{i}-{j}" for j in range(20)]
        texts += [" ".join(text), " ".join(text[:-1] + [f"end{i}"])]
    rng.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in nc.near_copy_groups(table).collect()}
    groups = groups_by_all_pairs(texts)[1]
    assert len(set(groups)) == 150
    assert [found[i] for i in range(len(texts))] == groups


def test_rows_without_ids_and_empty_table(spark):
    rows = [(None, "one two three"), (4, "one two three"), (None, "other"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(nc.near_copy_groups(table).collect(), key=repr) == sorted([(None, 1, 4), (4, 1, 4), (None, 1, None), (None, 0, None)], key=repr)
    assert nc.near_copy_groups(table.limit(0)).count() == 0
