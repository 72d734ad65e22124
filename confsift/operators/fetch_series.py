"""All fetches of a series at once: which items each further fetch of a component returns.

A fetch returns a component's newest items within the budget; the next one leaves out every
configuration that an earlier one returned. All items of a configuration are neighbours in fetch order, so
where a fetch starts decides where the next one does: behind the configuration that its budget ends in. That
is known for every possible start from running sums alone, before any fetch is made.

Following these pointers from a component's first item gives its fetches. Pointers are joined with
themselves, which doubles the fetches they jump over, so a series of n fetches is numbered in log n rounds.

A component with very many items is cut into blocks. A fetch never reaches beyond the block after the one it
starts in, so running sums, and the search for a fetch's end, stay within two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from confsift.operators.items import item_order
from confsift.operators.ordinal import number_rows
from confsift.sources.shared import shared_table

# The fewest characters that an item can add to a payload.
MIN_ITEM_COST = 56


def positions_that_matter(max_chars: int) -> int:
    """How many items a fetch can return, and one for the first that doesn't fit."""
    return max(0, (max_chars - 2) // MIN_ITEM_COST) + 1


def with_running_costs(items: DataFrame, block: int) -> DataFrame:
    """Add ``pos`` (1, 2, ... in fetch order), ``block`` and ``upto``, the costs of all items so far."""
    numbered = number_rows(items, ["component_id"], item_order(), "pos")
    numbered = shared_table(numbered.withColumn("block", F.expr(f"(pos - 1) div {block}")), "fetch-order")
    within = Window.partitionBy("component_id", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("component_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cost = F.coalesce("cost", F.lit(0)).cast("long")
    totals = (numbered.groupBy("component_id", "block").agg(F.sum(cost).alias("total"))
              .select("component_id", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    return (numbered.withColumn("upto", F.sum(cost).over(within)).join(totals, ["component_id", "block"])
            .withColumn("upto", F.col("upto") + F.col("offset")).drop("offset"))


def possible_fetches(items: DataFrame, max_chars: int) -> DataFrame:
    """What a fetch would return if it started with each configuration (component_id, start): n_items, status,
    and ``next``, where the fetch after it starts; NULL if there is none."""
    cost = F.coalesce("cost", F.lit(0))
    configs = items.groupBy("component_id", "config_id").agg(
        F.min(F.struct("pos", "block", (F.col("upto") - cost).alias("before"))).alias("first"), F.max("pos").alias("last"))
    configs = configs.select("component_id", F.col("first.pos").alias("start"), "first", "last")
    # Items stand in their own block and in the one before, where fetches that reach them start.
    things = items.select("component_id", F.explode(F.array("block", F.col("block") - 1)).alias("block"), "pos",
                          F.col("upto").alias("value"), F.lit(0).alias("is_start"), F.col("cost").isNull().alias("bad")).where("block >= 0")
    starts = configs.select("component_id", "first.block", F.col("start").alias("pos"),
                            (F.col("first.before") + max_chars - 2).alias("value"), F.lit(1).alias("is_start"), F.lit(False).alias("bad"))
    # What follows a start comes before it in descending order: Spark extends a frame that begins with the first row
    # from row to row, but reads one that ends with the last row anew for each row.
    near = Window.partitionBy("component_id", "block")
    item = F.when(F.col("is_start") == 0, F.col("pos"))
    over = F.min(item).over(near.orderBy(F.desc("value"), F.desc("is_start")).rowsBetween(Window.unboundedPreceding, -1))
    bad = F.min(F.when(F.col("bad"), F.col("pos"))).over(near.orderBy(F.desc("pos")).rangeBetween(Window.unboundedPreceding, 0))
    ends = (things.unionByName(starts).withColumn("over", over).withColumn("first_bad", bad)
            .withColumn("newest", F.max(item).over(near)).where("is_start = 1")
            .select("component_id", F.col("pos").alias("start"), F.coalesce(F.col("over") - 1, "newest").alias("end"), "first_bad"))
    lasts = configs.select("component_id", F.explode(F.sequence("start", "last")).alias("end"), "last")
    following = configs.select("component_id", F.col("start").alias("next"), (F.col("start") - 1).alias("last"))
    invalid = F.coalesce(F.col("first_bad") <= F.col("end"), F.lit(False))
    n_items = F.col("end") - F.col("start") + 1
    return (ends.join(lasts, ["component_id", "end"], "left").join(following, ["component_id", "last"], "left")
            .select("component_id", "start", "end", F.when(invalid, "invalid_json").otherwise("ok").alias("status"),
                    F.when(~invalid, n_items).alias("n_items"),
                    F.when(~invalid & (n_items > 0), F.col("next")).alias("next")))


def number_fetches(possible: DataFrame) -> DataFrame:
    """The fetches that each component's series consists of, with ``fetch_no``."""
    reached = possible.where("start = 1").select("component_id", "start", F.lit(1).alias("fetch_no"))
    jumps, width = possible.where("next is not null").select("component_id", "start", "next"), 1
    while jumps.limit(1).count():
        further = reached.join(jumps, ["component_id", "start"]).select(
            "component_id", F.col("next").alias("start"), (F.col("fetch_no") + width).alias("fetch_no"))
        reached = shared_table(reached.unionByName(further), "fetches")
        twice = jumps.toDF("component_id", "next", "after")
        jumps = shared_table(jumps.join(twice, ["component_id", "next"]).select("component_id", "start", F.col("after").alias("next")), "jumps")
        width *= 2
    return reached.join(possible, ["component_id", "start"])


def fetch_series(items: DataFrame, max_chars: int) -> tuple[DataFrame, DataFrame]:
    """``items``: component_id, config_id, row_id, job_start_at, cost (NULL if a text doesn't parse).

    Returns the fetches (component_id, fetch_no, status, n_items, is_last), and the items that they return
    (component_id, config_id, row_id, fetch_no, position)."""
    ordered = shared_table(with_running_costs(
        items.select("component_id", "config_id", "row_id", "job_start_at", "cost"), positions_that_matter(max_chars)), "running-costs")
    fetches = shared_table(number_fetches(shared_table(possible_fetches(ordered, max_chars), "possible-fetches")), "fetches")
    held = (fetches.where("n_items > 0").select("component_id", "fetch_no", "start", F.explode(F.sequence("start", "end")).alias("pos"))
            .join(ordered, ["component_id", "pos"])
            .select("component_id", "config_id", "row_id", "fetch_no", (F.col("pos") - F.col("start") + 1).alias("position")))
    return (fetches.select("component_id", "fetch_no", "status", F.col("n_items").cast("int").alias("n_items"), F.col("next").isNull().alias("is_last")), held)
