"""Mix sources to target weights along a training curriculum.

Each source has a weight at the start and at the end of training, with a straight line
between. The line's integral decides how many words the source contributes in all; its
course decides when. The documents of a source are put in a fixed random order, repeated as
often as its target asks, and each gets the training position at which the source's
cumulative demand reaches it, by inverting the integral. Sorting all documents by position
gives the mix.

A source may contribute at most ``max_repeats`` times its own words; what it cannot give is
shared among the others by weight.

Cumulative sums run within (source, slice of the random order), and the slices' totals carry
them on, so a source that holds a third of all documents is spread over many tasks.

Defined cases: NULL is a source of its own, after all others; a NULL or blank text has size
0, no words to take, and position NULL; a row loaded twice is two documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsift.llm.row_keys import row_key
from confsift.llm.words import word_count
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

MAX_REPEATS = 3

# Documents whose sizes one task sums in order, on average.
SLICE = 5_000


class Ramp(NamedTuple):
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """The integral over the training."""
        return (self.start + self.end) / 2


def cycle_ramps(sources: list[str | None]) -> dict[str | None, Ramp]:
    """Weights 1, 2, 3, 1, 2, 3, ... by the sources' code points, NULL last. Weight 1 fades
    out, 2 stays and 3 fades in."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    kinds = Ramp(1.5, 0.5), Ramp(2, 2), Ramp(2, 4)
    return {s: kinds[i % len(kinds)] for i, s in enumerate(ordered)}


def share_out(total: float, sizes: dict, weights: dict, max_repeats: float = MAX_REPEATS) -> dict:
    """Each source's part of ``total`` by weight, none above ``max_repeats`` times its size as
    long as others can take the excess."""
    parts, left, open_ = {}, float(total), set(sizes)
    while open_:
        per_weight = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if per_weight * weights[s] > max_repeats * sizes[s]}
        if not full:
            return parts | {s: per_weight * weights[s] for s in open_}
        parts |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(parts[s] for s in full)
        open_ -= full
    return parts


def plan_mix(docs: DataFrame, ramps=cycle_ramps, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each document: the id, size (words), source_size, target (the source's
    words in the mix), taken (the document's words in the mix) and positions (an array with a
    place in [0, 1) for each time that it is used).

    ``ramps`` maps the list of sources to a Ramp for each. The list of sources and their sizes
    is the only thing gathered on the driver."""
    spark = docs.sparkSession
    sizes = shared_table(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                     word_count(F.col(text_col)).alias("size")), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in
              sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    words = {s: size for s, (size, _) in totals.items()}
    curve = ramps(list(words))
    targets = share_out(sum(words.values()), words, {s: curve[s].weight for s in words}, max_repeats)
    rows = [(i, s, words[s], targets[s], *map(float, curve[s])) for i, s in enumerate(words)]
    plan = spark.createDataFrame(rows, "no int, s string, source_size long, target double, start double, end double")

    bits = max(0, math.ceil(math.log2(max([n for _, n in totals.values()], default=1) / SLICE)))
    shuffled = (sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
                .withColumn("order", F.xxhash64(F.lit("mix"), "id"))
                .withColumn("slice", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0).cast("long")))
    before = Window.partitionBy("no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (shuffled.groupBy("no", "slice").agg(F.sum("size").alias("n"))
              .select("no", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("no", "slice").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    # A document counts from its middle: it is used if the demand reaches that far.
    middle = F.col("offset") + F.col("sum") - F.col("size") / 2
    target = F.greatest("target", F.lit(1e-9))  # a source without words has the target 0
    used = F.filter(F.transform(F.lit(list(range(max_repeats))), lambda k: (middle + k * F.col("source_size")) / target),
                    lambda u: (u < 1) & (F.col("size") > 0))
    mean = (F.col("start") + F.col("end")) / 2
    # The share u of a source's words is due at t, where start * t + (end - start) * t * t / 2 = u * mean.
    due = lambda u: 2 * u * mean / (F.col("start") + F.sqrt(
        F.col("start") * F.col("start") + 2 * (F.col("end") - F.col("start")) * u * mean))
    return (shuffled.withColumn("sum", F.sum("size").over(within)).join(slices, ["no", "slice"])
            .withColumn("positions", F.transform(used, due))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "positions"))


def mix(docs: DataFrame, ramps=cycle_ramps, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """``docs`` in training order, each as often as the mix uses it, all columns as they were."""
    rows = docs.withColumn("__row", row_key(id_col, text_col))
    plan = (plan_mix(rows, ramps, "__row", text_col, source_col)
            .select(F.col("__row").alias("__id"), "positions").dropDuplicates(["__id"])
            .select("__id", F.explode("positions").alias("__position")))
    placed = rows.join(plan, F.col("__row") == F.col("__id"))
    return placed.orderBy("__position", "__id").drop("__row", "__id", "__position")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when the sources are mixed by weight, and when."""
    return plan_mix(read_table(spark, data_dir, "documents"))
