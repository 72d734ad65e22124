"""Frequent phrases whose words keep company more than chance would have it.

Every text is cut at punctuation and line breaks into pieces, and these into words. A suffix is a word with
those that follow it in its piece; all phrases begin one. Suffixes are routed by their leading words, so
the owner of a range of leading words holds all occurrences of the phrases that begin with them. It orders
pointers to its suffixes by multikey quicksort: a partition is split three ways by one word of a pivot, into
smaller, equal and greater; the equal part goes on with the next word. The size of an equal part is the count of the phrase
read so far. A part with fewer suffixes than a phrase must have holds no such phrase and is abandoned, so
most of the sorting never happens. All partitions take their next step together, in NumPy.

Equal suffixes that one worker meets are routed once with their number, and in packs, one for each owner.
The number of owners grows with the data.

A phrase scores by the square of its count over the product of its parts' counts, at the cut where that is lowest.
Phrases that mostly occur inside longer ones are dropped.

Defined cases: a NULL text has no words; a NULL language is 'und'; a row loaded twice counts twice; texts of any
length are read whole; columns other than the text and the language are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.operators.ordinal import top_within
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

LONGEST = 3       # words in a phrase
FEWEST = 10       # occurrences
TOP = 2_000       # phrases of a language
UNKNOWN = "und"

# Text behind the suffixes of one owner, in characters.
OWNED = 8_000_000

TOKEN = re.compile(r"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
STOPS = frozenset(".,;:!?\n\x0b\x0c\r")

# Words of one worker whose equal suffixes are counted before they are routed.
TOGETHER = 1_000_000

UPPER = re.compile("[A-Z]+")
PACK = {"routed_by": pa.int32(), "owner": pa.int64(), "words": pa.binary(), "suffixes": pa.binary(), "times": pa.binary()}
PACK_SCHEMA = "routed_by int, owner long, words binary, suffixes binary, times binary"
COUNTS = "lang string, words array<string>, n long"


def frequent(keys: np.ndarray, times: np.ndarray, routed_by: int, fewest: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Multikey quicksort. ``keys`` has a row for each depth and a column for each suffix; -1 ends a
    suffix. Yields pointers to suffixes, how many leading keys are meant, and how often these occur, for
    all at least ``fewest`` times and from depth ``routed_by`` on."""
    at, part = np.arange(keys.shape[1]), np.zeros(keys.shape[1], np.int64)
    depth = np.zeros(min(1, len(at)), np.int64)
    while len(at):
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        middle = at[(starts + np.append(starts[1:], len(at))) // 2]
        value, pivot = keys[depth[part], at], keys[depth, middle]
        side = part * 3 + 1 + np.sign(value - pivot[part])
        order = np.argsort(side, kind="stable")
        at, side = at[order], side[order]
        starts = np.flatnonzero(np.diff(side, prepend=-1))
        total = np.add.reduceat(times[at], starts)
        old, equal = side[starts] // 3, side[starts] % 3 == 1
        ended = equal & (pivot[old] < 0)
        deeper = depth[old] + equal
        enough = (total >= fewest) & ~ended
        for d in np.unique(deeper[enough & equal]):
            if d >= routed_by:
                found = enough & equal & (deeper == d)
                yield at[starts[found]], int(d), total[found]
        # Parts that are abandoned or read to the end leave; the others are numbered anew.
        stays = enough & (deeper < len(keys))
        sizes = np.diff(np.append(starts, len(at)))
        at, depth = at[np.repeat(stays, sizes)], deeper[stays]
        part = np.repeat(np.arange(len(depth)), sizes[stays])


def packs(owners: int):
    """Suffixes as packs for their owners."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        stream: list[int] = []

        def number(word: str) -> int:
            return known.setdefault(word, len(known))

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                low = text.lower() if text.isascii() else UPPER.sub(lambda m: m[0].lower(), text)
                # The language stands before each text as a number below -1, and -1 between pieces.
                stream.append(-2 - number(lang))
                stream += [-1 if word in STOPS else number(word) for word in TOKEN.findall(low)]
                if len(stream) > TOGETHER:
                    yield from pack(stream, list(known), owners)
                    known.clear()
                    stream.clear()
        yield from pack(stream, list(known), owners)
    return run


def pack(stream: list[int], known: list[str], owners: int) -> Iterator[pa.RecordBatch]:
    """The suffixes of a stream of numbered words. Languages alone and single words are routed apart, as
    their suffixes lie with many owners: ``routed_by`` tells how many leading keys decide the owner."""
    ids = np.array(stream + [-1] * LONGEST, np.int64)
    heads = np.flatnonzero(ids < -1)
    langs = np.repeat(-2 - ids[heads], np.diff(np.append(heads, len(ids))))
    ids = np.maximum(ids, -1)
    places = np.flatnonzero(ids >= 0)
    suffixes = np.stack([langs[places], *[ids[places + i] for i in range(LONGEST)]])
    for i in range(2, LONGEST + 1):  # nothing follows the end of a piece
        suffixes[i][suffixes[i - 1] < 0] = -1
    words = np.array(known, object)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in known), np.uint64)
    for routed_by in (1, 2, 3):
        keys = suffixes[:routed_by] if routed_by < 3 else suffixes[:, suffixes[2] >= 0]
        keys, times = distinct(keys, len(words))
        route = np.zeros(keys.shape[1], np.uint64)
        for key in keys[:routed_by]:
            route = (route ^ hashes[key]) * np.uint64(0x9E3779B97F4A7C15)
        owner = ((route >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        rows = []
        for these in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
            used, local = np.unique(np.append(keys[:, these], -1), return_inverse=True)
            rows.append((routed_by, int(owner[these[0]]), "\n".join(words[used[1:]]).encode(),
                         (local[:-1] - 1).astype(np.int32).tobytes(), times[these].astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, PACK.values())], list(PACK))


def distinct(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``keys`` (numbers from -1 to n - 1) and how often each occurs."""
    times = np.ones(keys.shape[1], np.int64)
    code = np.zeros(keys.shape[1], np.int64)
    for key in keys:  # renumbered after each key, so that codes stay small
        _, code = np.unique(code * (n + 1) + key + 1, return_inverse=True)
    _, first, times = np.unique(code, return_index=True, return_counts=True)
    return keys[:, first], times


def count_owned(fewest: int):
    """The frequent phrases among all suffixes of one owner."""
    def run(group: pa.Table) -> pa.Table:
        routed_by = group["routed_by"][0].as_py()
        known: dict[str, int] = {}
        parts, times = [], []
        for row in zip(*[group[c].to_pylist() for c in ("words", "suffixes", "times")]):
            ids = np.array([known.setdefault(w, len(known)) for w in row[0].decode().split("\n")] + [-1], np.int64)
            times.append(np.frombuffer(row[2], np.int32).astype(np.int64))
            parts.append(ids[np.frombuffer(row[1], np.int32).reshape(-1, len(times[-1]))])
        keys, times, words = np.concatenate(parts, 1), np.concatenate(times), np.array(list(known), object)
        langs, phrases, counts = [], [], []
        for at, depth, n in frequent(keys, times, routed_by, 1 if routed_by == 1 else fewest):
            found = words[keys[:depth, at]]
            langs += found[0].tolist()
            phrases += found[1:].T.tolist()
            counts += n.tolist()
        return pa.table({"lang": pa.array(langs, pa.string()), "words": pa.array(phrases, pa.list_(pa.string())),
                         "n": pa.array(counts, pa.int64())})
    return run


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fewest: int = FEWEST) -> DataFrame:
    """lang, words, n: every phrase of up to ``LONGEST`` words that occurs at least ``fewest`` times in its
    language, and for each language a row without words for the number of all words."""
    lang = F.url_encode(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)))  # without line breaks, like words
    texts = docs.select(lang.alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    owners = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // OWNED
    counts = texts.mapInArrow(packs(owners), PACK_SCHEMA).groupBy("routed_by", "owner").applyInArrow(count_owned(fewest), COUNTS)
    return counts.withColumn("lang", F.url_decode("lang"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fewest: int = FEWEST, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a (its count), l and r (its parts' counts), n (words of the language), score: the
    ``top`` phrases of each language."""
    counts = shared_table(count_phrases(docs, text_col, lang_col, fewest), "phrase-counts")
    counts = counts.select("lang", "n", "words", F.size("words").alias("size"), F.array_join("words", " ").alias("phrase"))
    phrases = counts.where("size > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("rest"))
    parts = counts.where(F.col("size").between(1, LONGEST - 1))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("above", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"))
              .withColumn("below", exact("l") * exact("r")).withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # The most frequent longer phrase around each shorter one.
    inner = (phrases.where("size > 2").select("lang", F.col("n").alias("longer"), "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"), "size")
             .select("lang", "longer", "words", "width", F.explode(F.expr("sequence(1, size - width + 1)")).alias("start"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("width")), " ").alias("phrase"))
             .agg(F.max("longer").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    totals = counts.where("size = 0").select("lang", "n")
    ranked = top_within(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                        [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank", ["phrase"])
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
