"""Dense row numbers within groups that stay parallel when one group is huge.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a group to
one task. When a single component holds a third of all items, that task sorts a third
of the data alone. Here the rows are range-partitioned on ``(g, o)`` instead, so a hot
group is spread over many partitions. Each partition numbers its rows locally; the
number of rows each (partition, group) holds is a table of at most
``partitions + groups`` rows, from which each group's offset in every partition
follows by a small window. The offsets are joined back (broadcast when the planner
sees they are small).

The tagged rows are persisted before the offsets are derived from them: the range
bounds come from a sample of the input, and an input produced by a shuffle has no fixed
row order, so two separate executions of the range shuffle could place rows
differently. With one persisted plan both uses, and any recomputation of a partition
lost with an executor, go through the same shuffle dependency and hence the same
bounds, and sorting makes the row order within a partition fixed. Pass only the narrow
columns that need numbering.

The ordering must be total (add unique key columns as the last tie-breakers) for the
numbers to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_PID, _MID, _FIRST, _OFFSET, _N = "__pid", "__mid", "__first_mid", "__offset", "__n"


def number_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                name: str, partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group of ``group_cols`` in ``order``.

    ``order`` holds sort expressions (``F.col("x").desc()``, ...). NULL group keys form
    their own group. ``kind`` is the type of the numbers.
    """
    group_cols = list(group_cols)
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = df.repartitionByRange(partitions, *sort_exprs) if partitions else df.repartitionByRange(*sort_exprs)
    tagged = (ranged.sortWithinPartitions(*sort_exprs)
              .withColumn(_MID, F.monotonically_increasing_id())
              .withColumn(_PID, F.shiftright(F.col(_MID), 33)))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = tagged.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias(_N), F.min(_MID).alias(_FIRST))
    w = Window.partitionBy(*[F.col(g) for g in group_cols]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PID).alias("__o" + _PID), F.col(_FIRST),
        *[F.col(g).alias(f"__o_{i}") for i, g in enumerate(group_cols)],
        F.coalesce(F.sum(_N).over(w), F.lit(0)).alias(_OFFSET))
    cond = [F.col(_PID) == F.col("__o" + _PID)]
    cond += [F.col(g).eqNullSafe(F.col(f"__o_{i}")) for i, g in enumerate(group_cols)]
    joined = tagged.join(offsets, cond, "inner")
    number = (F.col(_MID) - F.col(_FIRST) + F.col(_OFFSET) + 1).cast(kind)
    return joined.select(*[F.col(c) for c in df.columns], number.alias(name))


def top_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: Column | int,
               name: str, key_cols: Sequence[str], buckets: int | None = None,
               group_size: str | None = None) -> DataFrame:
    """The first ``limit`` rows of each group in ``order``, numbered 1.. in ``name``.

    ``limit`` may be a column (a per-group bound). Rows are first limited within
    (group, hash bucket of ``key_cols``), so each task of the first pass sees a slice of
    a hot group and keeps at most ``limit`` of its rows; the second pass ranks at most
    ``buckets * limit`` rows per group. The result is exact. With ``group_size``, each
    kept row also gets the number of rows of its whole group. ``buckets`` defaults to the
    session's shuffle partitions (at least 64), so a hot group is cut into as many
    slices as the cluster runs tasks; with a literal ``limit`` Spark also limits each
    slice inside the map tasks, before the shuffle.
    """
    group_cols = list(group_cols)
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    lim = F.lit(limit) if isinstance(limit, int) else limit
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    first = (df.withColumn("__bucket", bucket)
             .withColumn("__rn", F.row_number().over(w1))
             .withColumn("__bucket_n", F.count(F.lit(1)).over(Window.partitionBy(*group_cols, "__bucket")))
             .where(F.col("__rn") <= lim))
    out = first.withColumn(name, F.row_number().over(w2))
    if group_size:
        # Every bucket keeps its first row, which carries the bucket's size once.
        per_bucket = F.when(F.col("__rn") == 1, F.col("__bucket_n")).otherwise(F.lit(0))
        out = out.withColumn(group_size, F.sum(per_bucket).over(Window.partitionBy(*group_cols)))
    return out.where(F.col(name) <= lim).drop("__rn", "__bucket", "__bucket_n")
