"""Text operators against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confsift.llm import (byte_bpe, exact_dedup, html_text, line_dedup, mixing, personal_data, quality, simhash, threads,
                          token_counts)
from tests.conftest import extract

DOCS = "doc_id long, text string, source string, key string, id long, fp long"

ODD_TEXTS = [None, "", " \t\n", "Same text", "SAME TEXT", "same text", "Äpfel same", "äpfel same", "a", "a b", "x\x1cy \x85z",
             "word " * 30_000, "中文没有空格" * 50, "<|endoftext|> it's\r\n\r\n  two", "\U0001f600 é́   end"]


def docs(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], "k", -1, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df, name="doc_id"):
    return {r[name]: r for r in df.collect()}


@pytest.mark.parametrize("hash_key", [F.xxhash64, lambda text: F.length(text) % 3])
def test_exact_duplicates(spark, hash_key):
    """Also with a key so weak that most texts collide, and buckets that must split."""
    table = docs(spark, ODD_TEXTS)
    groups = defaultdict(list)
    for i, t in enumerate(ODD_TEXTS):
        groups[low(t)].append(i)
    found = by_id(exact_dedup.mark_duplicates(table.union(table.where("doc_id = 4")), hash_key=hash_key, capacity=1))
    assert len(found) == len(ODD_TEXTS)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.kept, r.text_sha256) == (max(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert r.group_size == len(ids) + (4 in ids)
    kept = exact_dedup.drop_duplicates(table.union(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_index_buckets_are_bounded_key_ranges(spark):
    table = docs(spark, [f"text {i}" for i in range(400)])
    index = exact_dedup.build_index(table, capacity=50).collect()
    sizes = Counter(r.bucket for r in index)
    assert len(index) == 400 and max(sizes.values()) <= 50 and len(sizes) >= 8
    assert all(r.chain == 1 for r in index)


def test_token_counts_and_ids_match_the_libraries(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(7)
    signs = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "!", "'s", "1", "é", "中", "<|endoftext|>", "aaaaaaa", "\U0001f600"]
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(400)]
    table = docs(spark, texts)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = byte_bpe.Vocabulary.read(f"{folder}/byte_bpe_50k.tiktoken")
    ranks = tiktoken.Encoding("own", mergeable_ranks=vocabulary.ranks, special_tokens={}, pat_str=(
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""))
    counts, digests = by_id(token_counts.count_tokens(
        table, open(f"{folder}/byte_bpe_50k.json", encoding="utf-8").read())), by_id(byte_bpe.encode_digests(table))
    for i, t in enumerate(texts):
        t = t or ""
        n = len(library.encode(t, add_special_tokens=False))
        assert tuple(counts[i]) == (i, len(t.encode()), n, n > 512)
        ids = ranks.encode_ordinary(t)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_offsets_and_split_characters(spark):
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = "one  two \U0001f9ff!"
    row = (docs(spark, [text]).select(byte_bpe.encode(F.col("text"), vocabulary).alias("ids"),
                                      byte_bpe.token_offsets(F.col("text"), vocabulary).alias("at"))
           .withColumn("whole", byte_bpe.decode(F.col("ids"), vocabulary).cast("string")).first())
    spans = list(zip(row.at[::2], row.at[1::2]))
    assert len(spans) == len(row.ids) and row.whole == text
    assert [text[a:b] for a, b in spans[:3]] == ["one", " ", " two"]
    assert len({s for s in spans if "\U0001f9ff" in text[slice(*s)]}) < len(spans) - 4 + 1
    lists = spark.createDataFrame([([],), (None,), (row.ids,), (row.ids[:1],)], "ids array<int>").coalesce(1)
    assert [r[0].decode() for r in lists.select(byte_bpe.decode(F.col("ids"), vocabulary)).collect()] == ["", "", text, "one"]


def plain_facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    times = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_counts(spark):
    texts = ODD_TEXTS + ["a b c a b c d", "a a a a", "x\nx\n\ny\nx ", "# 1\n# 1", "a b a b a b"]
    found = by_id(quality.judge(docs(spark, texts)))
    for i, t in enumerate(texts):
        r = found[i]
        want = plain_facts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_agrees_with_labels_it_never_saw(spark):
    folder = extract("sf0.1")
    rows = quality.document_quality(spark, folder).where("not base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("kept", "quality").collect()
    assert len(rows) > 1000 and sum(r.kept == bool(r.quality) for r in rows) >= 0.98 * len(rows)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    texts = [" ".join(["w"] * rng.randint(1, 40)) for _ in range(3000)] + [None, "", "one two"]
    sources = [None, "b", "a", "b", "Z", "b", "b"]
    table = docs(spark, texts, sources)
    plan = mixing.plan_mix(table).collect()
    assert [tuple(r) for r in sorted(plan)] == [tuple(r) for r in sorted(mixing.plan_mix(table).collect())]
    of = {i: sources[i % 7] for i in range(len(texts))}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size and r.taken == r.size * len(r.positions)
        assert all(0 <= p < 1 for p in r.positions)
        sizes[of[r.doc_id]] += r.size
        taken[of[r.doc_id]] += r.taken
        targets[of[r.doc_id]] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    weights = {"Z": 1, "a": 2, "b": 3, None: 1}
    free = [s for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
    assert len({round(targets[s] / weights[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - targets[s]) <= 40 for s in sizes)


def test_mix_gives_documents_in_training_order(spark):
    table = docs(spark, ["w " * (i % 9) for i in range(300)], ["a", "b"])
    ramps = lambda sources: {"a": mixing.Ramp(2, 0.1), "b": mixing.Ramp(0.1, 2)}
    mixed = mixing.mix(table, ramps)
    rows = mixed.collect()
    assert mixed.columns == table.columns
    early = Counter(r.source for r in rows[:len(rows) // 4])
    assert early["a"] > 2 * early["b"]
    assert mixing.share_out(10, {"x": 1, "y": 100}, {"x": 1, "y": 1}) == {"x": 3, "y": 7}


def test_simhash_groups(spark):
    import numpy as np
    import xxhash

    base = [f"w{i}" for i in range(200)]
    near = [" ".join(base[:k] + ["CHANGED"] + base[k + 1:]) for k in range(0, 200, 9)]
    texts = ODD_TEXTS + near + near[:3] + ["q r s t", "q r s T"]
    found = by_id(simhash.near_duplicate_groups(docs(spark, texts)))

    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = list(map(plain, texts))
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert np.unique(group).size < len(texts)


@pytest.mark.parametrize("parts", [4, 8])
def test_tiles_miss_no_link(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "parts_for", lambda n: parts)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    for p in list(prints):
        prints |= {p ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(4)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), tile=8).collect()
    top = {p: p for p in prints}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    def groups(pairs):
        top.update({p: p for p in prints})
        for a, b in pairs:
            top[find(a)] = find(b)
        out = defaultdict(set)
        for p in prints:
            out[find(p)].add(p)
        return sorted(map(sorted, out.values()))

    assert groups(map(tuple, links)) == groups((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2)


def test_lines_of_a_site(spark):
    pages = [(i, "Site", f"Menu\nown {i}\nMenu\n\nshared") for i in range(10)]
    pages += [(10 + i, "site2", "Menu\nshared") for i in range(3)] + [(20, None, "Menu"), (21, "Site", None)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, host string, text string, total long")
    found = by_id(line_dedup.drop_boilerplate(table), "page_id")
    assert found[4].text == "own 4\n" and found[4].n_dropped == 3
    assert found[11].text == "Menu\nshared" and found[20].text == "Menu" and found[21].text == ""
    assert len(found) == len(pages)
    hosts = spark.createDataFrame([("https://u:p@A.example.com:80/x?y",), ("nothing",), (None,)], "url string")
    assert [r[0] for r in hosts.select(line_dedup.host_of(F.col("url"))).collect()] == ["a.example.com", None, None]


PAGES = {
    "<body><nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p>One,\n two<br>three<p>Four</article><footer>f</footer>": "T & U\n\nOne, two three\n\nFour",
    "<div id=x><h1>Head</h1><div class='post'><p>Long text, with commas, here.<p>More</div><div class=comments><p>I, too, like, it</div></div>": "Head\n\nLong text, with commas, here.\n\nMore",
    "<script>if (a</p>b) x()</script><p>a < b &lt; c": "a < b < c",
    "<p>x</p><aside>side</aside><form>q<input></form><div class='cookie-notice'>We use, well, cookies</div>": "x",
    "<!-- open <p>never": "", "": "", None: "",
}


def test_main_text(spark):
    table = spark.createDataFrame(list(enumerate(PAGES)), "page_id long, html string")
    found = by_id(table.select("page_id", html_text.main_texts("html").alias("text")), "page_id")
    assert [found[i].text for i in range(len(PAGES))] == list(PAGES.values())


def test_copies_of_a_page_are_no_boilerplate(spark):
    pages = [(i, "small", f"Menu\nown {i}") for i in range(4)] + [(i, "small", "Menu\nArticle\nEnd") for i in range(4, 9)]
    pages += [(10 + i, "other", f"Menu\nown {i}\n" + "twice" * (i < 2)) for i in range(6)]
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id long, host string, text string")), "page_id")
    assert {found[i].text for i in range(4, 9)} == {"Article\nEnd"} and found[0].text == "own 0"
    assert found[10].text == "own 0\ntwice"


@pytest.mark.parametrize("page, text", [
    ("<body><svg class='i'/><article><h1>T</h1><p>One <svg viewBox='0 0'/> two<p>Three</article>", "T\n\nOne two\n\nThree"),
    ("<main><header><h1>T</h1><p>By A</p></header><p>One, two.</p></main>", "T\n\nBy A\n\nOne, two."),
    ("<header><a>Home</a></header><div class=post><header><h1>T</h1></header><p>One, two.</p></div>", "T\n\nOne, two."),
    ("<header><h1>Site</h1>Motto</header><main><p>One, two.</p></main>", "One, two."),
    ("<div id=page><header><h1>Site</h1>Motto</header><main><h1>T</h1><p>One, two.</p></main></div>", "T\n\nOne, two."),
])
def test_icons_and_title_headers(page, text):
    assert html_text.main_text(page) == text


WRAPPED = "<h1>Head</h1><p>Long text, with commas, here.</p><p>More of it.</p>"


@pytest.mark.parametrize("page", [
    f"<div class='elementor-widget-container'>{WRAPPED}</div>",
    f"<div class='content-sidebar-wrap'><div>{WRAPPED}</div><div class=sidebar><p>Side, too</div></div>",
    f"<div class='right-sidebar'>{WRAPPED}</div><div class='main-menu'>Menu</div>",
    f"<form id=form1><div class='site-header'>Site</div><div>{WRAPPED}</div><form class=search>q</form></form>",
    "<article><div class='entry-header'><h1>Head</h1></div><p>Long text, with commas, here.<p>More of it."
    "<form><p>Mail<input></form><div class='share-box-x'><a>Share</a></div></article>",
])
def test_wrappers_around_an_article_keep_it(page):
    assert html_text.main_text(page) == "Head\n\nLong text, with commas, here.\n\nMore of it."


@pytest.mark.parametrize("page", [
    "<main><section>{long}</section><section><h2>End</h2><p>Short.</p></section><div><a>More</a></div></main>",
    "<main><div><div>{long}</div></div><div><div><h2>End</h2></div><div><p>Short.</p></div></div></main>",
    "<div id=x><div class=a><div>{long}</div></div><div class=a><div><h2>End</h2><p>Short.</p></div></div></div>",
])
def test_short_sections_stay(page):
    long = "<p>A long, long paragraph, with commas.</p>" * 10
    assert html_text.main_text(page.format(long=long)).endswith("with commas.\n\nEnd\n\nShort.")


# Addresses and numbers below are made up for the test.
PERSONAL = [None, "", "a.b@c.example.org, x@y", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111 1111 1111 1112",
            "+1 (389) 555-5010. +12 3", "é +49 30 555 0100 ü me@x.example.com_y@z.example.com", "7" * 3000, "a" * 50_000 + "@", "+1" + "(" * 5000]


def test_matches_stand_where_plain_patterns_find_them(spark):
    """Addresses and numbers made up for the test, also many in one text."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    texts = [None, "", "1", "no sign", "é a.b@c-d.e, x@y.z@w.v", "1.2.3.4.5.6.7.8 at 10.0.0.1", "12 34-56 7  8", "+49 (170) 123-4567 +1", "\U0001f600 12-34 a1b22 +1 2" * 200]
    found = personal_data.matches(docs(spark, texts).union(docs(spark, texts[:6])), "doc_id", "text")
    got = sorted((r.id, r.source, r.nth, r.found, r.start, r.end, r.before, r.after) for r in found.where("source like 'strict:%'").collect())
    want = []
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            last = 0
            for nth, m in enumerate(re.finditer(pattern, text or "")):
                following = re.compile(pattern).search(text, m.end())
                gap = text[m.end():following.start() if following else None]
                want.append((i, f"strict:{kind}", nth, m[0], m.start(), m.end(), text[last:m.start()][-personal_data.CONTEXT:], gap[:1]))
                last = m.end()
    assert got == sorted(want) and len(want) > 500
    assert {r.id for r in found.where("source is null").collect()} == {0, 1, 2, 3}


def test_texts_are_split_once_for_all_matches(spark):
    plan = personal_data.matches(docs(spark, ["a"]), "doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 2 * len(personal_data.STRICT | personal_data.GENEROUS) + 2
    assert "Contains(" in plan


def test_personal_data(spark):
    def luhn(n):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0

    n_digits = lambda m: len(re.sub("[^0-9]", "", m))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= n_digits(m) <= 15)}
    texts = [t for t in PERSONAL if t is None or len(t) < 10_000]
    found = by_id(personal_data.find_personal_data(docs(spark, PERSONAL).union(docs(spark, PERSONAL[:3]))))
    assert len(found) == len(PERSONAL)
    for i, t in enumerate(PERSONAL):
        if t in texts:
            want = [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, t or "") if ok(m[0])]
            assert [tuple(s) for s in found[i].strict] == want
            assert set(want) <= {tuple(s) for s in found[i].spans}
    spans = F.lit(None).cast("array<struct<kind:string,start:long,end:long>>")
    table = docs(spark, ["call +1 389 555 5010 now"]).withColumn("spans", F.expr(
        "array(named_struct('kind','phone','start',5L,'end',20L), named_struct('kind','card','start',6L,'end',12L))"))
    assert table.select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0] == "call [phone] now"
    assert table.select(personal_data.redact(F.col("text"), spans)).first()[0] is None


# Made up for the test, like the addresses and numbers above.
LOOSE = {"Write to jane (at) mail (dot) com please": "jane (at) mail (dot) com", "bob.lee[at]some-host.org": "bob.lee[at]some-host.org",
         "Ring 389 555-5010 today": "389 555-5010", "or (389) 555-5011.": "389) 555-5011", "Karte 4111.1111.1111.1111 gilt": "4111.1111.1111.1111",
         "paid with 3782 822463 10005": "3782 822463 10005"}
HARMLESS = ["Version 10.0.19041.1288 is out", "on 2021-03-14 and 14.03.2021", "sold for 1.250.000 euro, or $1250000.00", "from 1998-2004",
            "lunch @ noon. Then we left", "4111.1111.1111.1112", "a86400123f", "about 12345678 rows", "ISBN 978-3-16-148410-0", "999.123.123.123"]


def test_loosely_written_personal_data_is_added(spark):
    found = by_id(personal_data.find_personal_data(docs(spark, [*LOOSE, *HARMLESS])))
    spans = [[text[s.start:s.end] for s in found[i].spans] for i, text in enumerate([*LOOSE, *HARMLESS])]
    assert spans == [[span] for span in LOOSE.values()] + [[]] * len(HARMLESS)
    assert all(not r.strict for r in found.values())


def test_conversations_from_quotes(spark):
    """Chat turns made up for the test."""
    rows = [(1, 10, "Hello all\n\nWho comes on Friday?"), (2, 11, "Hello all\n\nSomething else"),
            (3, 12, "I do\n\nOn Monday, A wrote:\n> Hello all\n>\n> Who comes\n> on Friday?"),
            (4, 13, "> I do\n>> Who comes on Friday?\nMe too"), (5, 14, "> never said\nWhat?"), (6, 15, None), (7, 16, "> hello all\nHi")]
    table = spark.createDataFrame(rows + rows[:2], "message_id long, sent long, text string")
    found = by_id(threads.build_conversations(table), "message_id")
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in found.items()} == {
        1: (1, None, 0), 2: (2, None, 0), 3: (1, 1, 1), 4: (1, 3, 2), 5: (5, None, 0), 6: (6, None, 0), 7: (2, 2, 1)}
    assert (found[3].text, found[4].text, found[6].text) == ("I do", "Me too", "")


def test_no_text_is_lost_for_its_id(spark):
    """Each step keeps different texts whose ids are NULL or the same."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(rng.sample(words, 120)) + "." for _ in range(12)]
    rows = [(None if i < 5 else 7 if i < 9 else i, t, "s") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + [(None, "#", "s"), (7, "#", "s")], "doc_id long, text string, source string")
    good = quality.drop_poor(table)
    assert sorted(r.text for r in good.collect()) == sorted(texts)
    copies = good.union(good)
    assert sorted(r.text for r in exact_dedup.drop_duplicates(copies).collect()) == sorted(texts)
    assert sorted(r.text for r in simhash.drop_near_duplicates(good).collect()) == sorted(texts)
    mixed = mixing.mix(good)
    assert mixed.columns == table.columns and sorted(r.text for r in mixed.collect()) == sorted(texts)


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_dedup.drop_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert quality.drop_poor(none).count() == mixing.mix(none).count() == 0
    assert byte_bpe.encode_digests(none).count() == personal_data.find_personal_data(none).count() == 0
    assert threads.build_conversations(spark.createDataFrame([], "message_id long, sent long, text string")).count() == 0
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], "host string, text string")).count() == 0


DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size FROM (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
WINDOW same AS (PARTITION BY t)"""


def test_duplicates_equal_sql(spark):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{extract('sf0.01')}/documents.parquet')")
    found = exact_dedup.duplicate_documents(spark, extract("sf0.01")).select("doc_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(DUPLICATES_SQL).fetchall())
