"""Quality of texts by weak supervision.

Each rule looks at one property of a text and votes that it is good, that it is bad, or
abstains. How far a rule can be trusted isn't set by hand: expectation-maximisation estimates
from all documents how often each rule votes right on good and on bad texts, without any
labels. A document's votes, weighed by these accuracies, give the probability that it is good.

The estimation needs only how many documents share each combination of votes, at most
3 ** (number of rules) rows, whatever the number of documents.

Two plain checks come first: texts of fewer than ``MIN_WORDS`` words, or with more than half of
their words in repeated three-word windows, are never kept. As they need no votes, the estimation is
about all others.

Defined cases: a NULL text has no words and isn't kept; a row loaded twice is two documents
with one verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.llm.row_keys import row_key
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Answers of a rule.
BAD, GOOD, ABSTAIN = 0, 1, 2

# How often a rule is expected to give each answer on a good and on a bad text, and how many
# texts are expected to be good, before any is seen; and how many imagined texts that is worth.
ON_GOOD = np.array([0.01, 0.5, 0.49])
ON_BAD = np.array([0.4, 0.2, 0.4])
SHARE_GOOD = 0.8
IMAGINED = 10

# Documents are kept from this probability on.
MIN_PROBABILITY = 0.5

SYMBOLS = "#*$%&|<>"

FACTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
         "n_distinct_words", "n_upper_words", "n_plain_words"]

WINDOW = 3


def repeated_words(words: list) -> int:
    """Words that lie in a window of three that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.sort(h[:-2] * np.uint64(31 * 31 + 2) + h[1:-1] * np.uint64(31) + h[2:])
    if (sums[1:] != sums[:-1]).all():
        return 0  # no two windows are equal, as equal ones have equal sums
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    n = covered = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            n += at + WINDOW - max(at, covered)
            covered = at + WINDOW
    return n


def facts(text: str | None) -> tuple[int, ...]:
    """The counts that FACTS names."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # at blank, tab and line breaks only
    if not text.isascii():
        words = [w.decode() for w in words]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    kind = type(words[0]) if words else str
    upper, plain = sum(map(kind.isupper, words)), sum(map(kind.isalpha, words))
    plain += sum(w[:-1].isalpha() for w in itertools.filterfalse(kind.isalpha, words))
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), upper, plain)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FACTS]))
def text_facts(text: pa.Array) -> pa.Array:
    columns = zip(*[facts(t.as_py()) for t in text]) if len(text) else [[] for _ in FACTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], FACTS)


def votes(fact: Column) -> list[Column]:
    """A vote of each rule: GOOD, BAD, or NULL for no opinion. Most rules look for one fault, and
    its absence says nothing. A plain word has letters only, but for its last character."""
    words, lines = (F.greatest(fact[name], F.lit(1)) for name in ("n_words", "n_lines"))
    length, plain = fact["word_chars"] / words, fact["n_plain_words"] / words

    def fault(found: Column) -> Column:
        return F.when(found, F.lit(BAD))

    return [
        fault(fact["n_symbols"] / words > 0.25),
        fault(fact["n_repeat_words"] / words > 0.3),
        fault((lines > 2) & (fact["n_dup_lines"] / lines > 0.34)),
        fault((words >= 50) & (fact["n_distinct_words"] / F.sqrt(words.cast("double")) < 3)),
        fault(fact["n_upper_words"] / words > 0.5),
        F.when(plain > 0.8, GOOD).when(plain < 0.6, BAD),
        F.when(length.between(3.5, 7), GOOD).when(~length.between(2.5, 10), BAD),
    ]


def estimate(answers: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over combinations of answers (rows of BAD, GOOD, ABSTAIN) and how
    often each occurs.

    Returns the log odds of a good text before any vote, and what each answer of each rule adds
    to them. An abstention is an answer of its own, as rules abstain more on some texts than on
    others. A few imagined texts of each kind hold on to the beliefs at the start."""
    given = np.eye(3)[answers]
    good, bad = (np.tile(belief, (answers.shape[1], 1)) for belief in (ON_GOOD, ON_BAD))
    share = SHARE_GOOD
    for _ in range(rounds):
        start, adds = np.log(share / (1 - share)), np.log(good / bad)
        # A vote never speaks against what it says.
        adds[:, BAD], adds[:, GOOD] = np.minimum(adds[:, BAD], 0), np.maximum(adds[:, GOOD], 0)
        held = counts / (1 + np.exp(-np.clip(start + np.einsum("prk,rk->p", given, adds), -50, 50)))
        good = (np.einsum("p,prk->rk", held, given) + IMAGINED * ON_GOOD) / (held.sum() + IMAGINED)
        bad = (np.einsum("p,prk->rk", counts - held, given) + IMAGINED * ON_BAD) / ((counts - held).sum() + IMAGINED)
        new = (held.sum() + IMAGINED * SHARE_GOOD) / (counts.sum() + IMAGINED)
        if abs(new - share) < 1e-9:
            break
        share = new
    return float(start), adds


def good_probability(judged: DataFrame, cast: list[Column]) -> Column:
    """The probability of good from the votes, with accuracies estimated over all rows of ``judged``."""
    cast = [F.coalesce(v, F.lit(ABSTAIN)) for v in cast]
    names = [f"v{i}" for i in range(len(cast))]
    rows = judged.select(*[v.alias(n) for v, n in zip(cast, names)]).groupBy(*names).count().collect()
    answers = np.array([r[:-1] for r in rows], int).reshape(-1, len(cast))
    start, adds = estimate(answers, np.array([r["count"] for r in rows], float))
    odds = reduce(add, [F.element_at(F.lit([float(x) for x in by_answer]), v + 1) for v, by_answer in zip(cast, adds)],
                  F.lit(start))
    return 1 / (1 + F.exp(-odds))


def base_failed(fact: Column) -> Column:
    return ((fact["n_words"] < MIN_WORDS)
            | (100 * fact["n_repeat_words"] > MAX_REPEATED_PERCENT * fact["n_words"]))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: the id, the counts, base_failed, probability, kept."""
    fact = F.col("fact")
    counted = shared_table(docs.select(F.col(id_col).alias("id"), text_facts(F.col(text_col)).alias("fact")), "text-facts")
    failed = base_failed(fact)
    probability = good_probability(counted.where(~failed), votes(fact))
    return (counted.select(F.col("id").alias(id_col), "fact.*", failed.alias("base_failed"), probability.alias("probability"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY)))


def drop_poor(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are kept, all columns as they were. Each row is judged by its own text, whatever its id."""
    rows = docs.withColumn("__row", row_key(id_col, text_col))
    keep = judge(rows, "__row", text_col).where("kept").select(F.col("__row").alias("__keep"))
    return rows.join(keep, F.col("__row") == F.col("__keep"), "left_semi").drop("__row")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the verdict and the probability of good quality for every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
