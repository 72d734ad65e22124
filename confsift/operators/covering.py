"""Samples that together show as many settings of a component as possible.

Greedy maximum coverage: each sample is the candidate that adds most key paths to those already shown, which is
the best that any fast method guarantees. Candidates with the same paths are one to begin with, each round works on
all components together, and what remains to be shown shrinks from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.functions.udfs import key_paths, spread
from confsift.operators.items import item_order
from confsift.operators.ordinal import number_rows
from confsift.operators.sanitize import with_sample_texts
from confsift.operators.selection import DEFAULT_SAMPLES
from confsift.sources.shared import shared_table


def shown_paths(cands: DataFrame, configurations: DataFrame, config_rows: DataFrame) -> DataFrame:
    """component (a key that is never NULL), turn (the newest candidate with these paths) and one of its paths. Those of
    rows are kept apart from those of configurations."""
    ranked = number_rows(cands.select("component_id", "config_id", "row_id", "job_start_at"), ["component_id"], item_order(), "turn")
    texts = spread(with_sample_texts(ranked, configurations, config_rows))
    of_row = F.transform(key_paths(F.when(F.col("config_row_json") != "", F.col("config_row_json"))), lambda p: F.concat(F.lit("row "), p))
    paths = F.concat(key_paths("config_json"), F.coalesce(of_row, F.array().cast("array<string>")))
    different = (texts.select("component_id", "config_id", "row_id", "turn", paths.alias("paths"))
                 .groupBy("component_id", "paths").agg(F.min(F.struct("turn", "config_id", "row_id")).alias("item")))
    return different.select(F.struct("component_id").alias("component"), "item", F.explode("paths").alias("path"))


def covering_samples(cands: DataFrame, configurations: DataFrame, config_rows: DataFrame, n: int = DEFAULT_SAMPLES) -> DataFrame:
    """At most ``n`` samples of each component: component_id, sample_no, config_id, row_id, n_new (paths that no earlier
    sample shows) and n_left (paths that still none shows). A component ends early when nothing is left."""
    hidden = shared_table(shown_paths(cands, configurations, config_rows), "hidden-paths")
    picked = []
    for number in range(1, n + 1):
        gains = hidden.groupBy("component", "item").agg(F.count(F.lit(1)).alias("n_new"))
        best = gains.groupBy("component").agg(F.max_by(F.struct("item", "n_new"), F.struct("n_new", -F.col("item.turn"))).alias("best"))
        best = shared_table(best.select("component", "best.item", "best.n_new"), "covering-samples")
        shown = hidden.join(best, ["component", "item"]).select("component", "path")
        hidden = shared_table(hidden.join(shown, ["component", "path"], "left_anti"), "hidden-paths")
        left = hidden.groupBy("component").agg(F.count_distinct("path").alias("n_left"))
        picked.append(best.join(left, "component", "left").withColumn("sample_no", F.lit(number)))
    samples = picked[0]
    for more in picked[1:]:
        samples = samples.unionByName(more)
    return samples.select("component.component_id", "sample_no", "item.config_id", "item.row_id", F.col("n_new").cast("int").alias("n_new"),
                          F.coalesce("n_left", F.lit(0)).cast("int").alias("n_left"))
