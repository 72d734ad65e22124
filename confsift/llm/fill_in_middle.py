"""Rearrange texts so that a model learns to fill in a missing middle.

A text of n units (a word with the white space before it) is cut at two ranks into prefix, middle and
suffix, and written with the middle last: as <P>prefix<S>suffix<M>middle (psm) or
<S>suffix<P>prefix<M>middle (spm). Some texts stay plain.

The ranks count units, but a text is cut by code points. An indexable skip list leads from one to the
other: its lowest lane has a link for each unit, and each lane above it skips over several links of the
one below. Every link carries how many units and how many code points it spans. A search starts in the
top lane, follows links as long as their units don't pass the rank, and goes down a lane where they do,
so it ends exactly at the rank, with the code points on the way added up.

Draws depend on the id alone, so reruns agree. Defined cases: a NULL text counts as empty and is plain, as
are texts that contain one of the marks; a NULL id draws like the id 'null'; a row loaded twice gives two equal
rows; other columns stay as they are, but one named ``fim`` is replaced; texts of any length are cut whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.sources.tables import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKS = "<[PSM]>"

# Percentage of texts that are rearranged, and of those written suffix first.
RATE = 50
SUFFIX_FIRST = 80
SEED = 42

# Links that one of the next lane skips, on average.
SKIP = 16


class UnitList:
    """Widths in code points by rank. ``coin`` draws which links start one of the next lane; that
    changes how fast a search is, not what it finds."""

    def __init__(self, widths: np.ndarray, coin: Callable[[int], np.ndarray]):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths, None)]
        while len(units) > 2 * SKIP:
            heads = coin(len(units)) < 1 / SKIP
            heads[0] = True
            starts = np.flatnonzero(heads)
            if len(starts) == len(units):
                continue
            units, widths = np.add.reduceat(units, starts), np.add.reduceat(widths, starts)
            self.lanes.append((units, widths, starts))

    def width_before(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        at = passed = width = 0
        for units, widths, starts in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                width += int(widths[at])
                at += 1
            if passed == rank:
                break
            if starts is not None:
                at = int(starts[at])
        return width


def cut_text(text: str, draws: tuple[int, int], coin: Callable[[int], np.ndarray]) -> tuple[int, int, int]:
    """The number of units, and the code points before the middle and before the suffix."""
    widths = np.fromiter(map(len, UNIT.findall(text)), np.int64)
    n = len(widths)
    low, high = sorted(draw % (n + 1) for draw in draws)
    units = UnitList(widths, coin)
    return n, units.width_before(low), units.width_before(high)


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "low", "high")])


@F.arrow_udf(CUTS)
def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    coin = np.random.default_rng(SEED).random
    rows = [cut_text(t or "", (a, b), coin) for t, a, b in zip(texts.to_pylist(), first.to_pylist(), second.to_pylist())]
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], CUTS.names)


def draw(id_: Column, nth: int, seed: int) -> Column:
    """The nth of eight numbers below 2^32 that an id draws."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("null"))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = RATE,
                   suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """``docs`` with the column ``fim``: n (units), form ('plain', 'psm' or 'spm'), prefix_chars, middle_chars (NULL if
    plain) and output, the text as the model reads it."""
    text, at = F.coalesce(text_col, F.lit("")), F.col("__cuts")
    form = (F.when((text == "") | text.rlike(MARKS) | (draw(F.col(id_col), 2, seed) % 100 >= rate), "plain")
            .when(draw(F.col(id_col), 3, seed) % 100 < suffix_first, "spm").otherwise("psm"))
    part = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    prefix, middle, suffix = part(F.lit(0), at["low"]), part(at["low"], at["high"]), part(at["high"], F.length(text))
    output = (F.when(F.col("__form") == "plain", text)
              .when(F.col("__form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
              .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle)))
    moved = F.col("__form") != "plain"
    return (docs.withColumn("__cuts", cuts(text, draw(F.col(id_col), 0, seed), draw(F.col(id_col), 1, seed)))
            .withColumn("__form", form)
            .withColumn("fim", F.struct(at["n"].alias("n"), F.col("__form").alias("form"),
                                        F.when(moved, at["low"]).alias("prefix_chars"),
                                        F.when(moved, at["high"] - at["low"]).alias("middle_chars"), output.alias("output")))
            .drop("__cuts", "__form"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    parts = F.split(output, MARKS, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and written, with digests of the output and of the text rebuilt from it."""
    fim = F.col("fim")
    return fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", fim["n"].alias("n"), fim["form"].alias("form"), fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"), F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(restore(fim["output"], fim["form"]), 256).alias("restored_sha256"))
