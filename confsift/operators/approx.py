"""Cheap estimates for planning full runs at scale.

They use mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) that aggregate partially in every task, so no raw value
crosses a shuffle and no group is ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.functions.keys import with_component_ids
from confsift.operators.ordinal import top_within

# Relative standard deviation of the distinct-count sketches.
SHAPE_RSD = 0.01
RUNS_LG_K = 16  # a relative error of about 0.4 %
# Accuracy of the quantile summaries (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_shape_counts(object_configs: DataFrame) -> DataFrame:
    """Estimated distinct shapes per component (``object_configs`` carries
    ``profile.paths``)."""
    shape = F.xxhash64(F.array_join(F.col("profile.paths"), "\u0000"))
    return (object_configs.groupBy("component_id")
            .agg(F.approx_count_distinct(shape, SHAPE_RSD).cast("double").alias("n_shapes")))


def approx_item_cost_quantiles(costs: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of item cost per component, from items that
    printed (``component_id``, ``cost``)."""
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (costs.where(F.col("cost").isNotNull()).groupBy("component_id")
            .agg(F.count(F.lit(1)).alias("n_items"), q.alias("q"))
            .select("component_id", "n_items", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_top_components_by_runs(configurations: DataFrame, jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` components with the most distinct runs, estimated.

    Runs are sketched per configuration first, so the join to the components and everything
    after it sees one sketch for each configuration, however many runs it has."""
    cfg = with_component_ids(configurations).select("config_id", "component_id")
    runs = (jobs.where(F.col("config_id").isNotNull())
            .groupBy("config_id").agg(F.hll_sketch_agg("job_id", RUNS_LG_K).alias("sketch")))
    counts = (runs.join(cfg, "config_id", "inner").groupBy("component_id")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_runs")))
    return (top_within(counts, [], [F.col("n_runs").desc(), F.col("component_id").asc_nulls_last()], n, "__rank",
                       ["component_id"])
            .select("component_id", F.col("n_runs").cast("long")))
