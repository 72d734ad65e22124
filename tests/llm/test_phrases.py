"""Phrases against plain counting; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from confsift.llm import phrases


def plain(rows, fewest, top):
    """The same by counting every phrase in a dictionary."""
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < fewest:
            continue
        longer = [n for (lg, *w), n in f.items() if lg == lang and n >= fewest and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, found = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return found


@pytest.mark.parametrize("owned", [100, 8_000_000])
def test_phrases_equal_plain_counting(spark, monkeypatch, owned):
    """With many owners and with one."""
    monkeypatch.setattr(phrases, "OWNED", owned)
    monkeypatch.setattr(phrases, "TOGETHER", 10 * owned)
    rng = random.Random(5)
    words = ["the", "The", "new", "york", "city", "a", "of", "é", "中文", "x\x1cy", "#", "in", "spite"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"])
                                                  for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("en", "new york city " * 2000), ("la", "once"), ("x\n y", "a b " * 20)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    found = phrases.mine_phrases(table, top=40).collect()
    assert sorted(map(tuple, found)) == plain(rows, 10, 40)
    assert {r.lang for r in found} == {"en", "de", "und", "x\n y"}


def test_quicksort_counts_prefixes():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 4, (3, 500))
    keys[2][keys[1] == 0] = -1
    times = rng.integers(1, 3, 500)
    want = Counter()
    for column, n in zip(keys.T.tolist(), times.tolist()):
        for d in (1, 2, 3):
            if -1 not in column[:d]:
                want[tuple(column[:d])] += n
    got = {tuple(keys[:d, p]): n for at, d, ns in phrases.frequent(keys, times, 1, 20) for p, n in zip(at, ns)}
    assert got == {k: n for k, n in want.items() if n >= 20}


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
