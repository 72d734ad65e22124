"""How well example records stand for real configurations, and what they give away about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators.examples import named_example_files, read_examples
from confsift.operators.items import eligible_configurations
from confsift.operators.validate import document_lines
from confsift.policy import Policy

# Texts that sanitising puts in the place of others, and the empty one.
PLACEHOLDERS = ["", "<secret>", "<redacted>"]


def example_coverage(example_files: DataFrame, configurations: DataFrame, jobs: DataFrame, policy: Policy) -> DataFrame:
    """Per component with an example file: its eligible configurations, how many of them use only
    keys that some example shows, and how many key paths no example shows.

    Configurations with the same key paths are counted together before they meet the examples. The
    paths of a component's examples come from one file, so they fit in a row."""
    from confsift.functions.udfs import key_paths, spread
    files = named_example_files(example_files)
    shown = (read_examples(files).select("component_id", F.explode(key_paths("config_example")).alias("path"))
             .groupBy("component_id").agg(F.collect_set("path").alias("shown")))
    shown = (files.select("component_id").join(shown, "component_id", "left")
             .select("component_id", F.coalesce("shown", F.array().cast("array<string>")).alias("shown")))
    texts = eligible_configurations(configurations, jobs, policy).select("component_id", "config_json")
    objects = texts.where(F.ltrim("config_json", F.lit(" \t\r\n")).startswith("{"))
    shapes = (spread(objects).select("component_id", key_paths("config_json").alias("paths")).where("paths is not null")
              .groupBy("component_id", "paths").agg(F.count(F.lit(1)).alias("n")))
    missing = shapes.join(shown, "component_id").select("component_id", "n", F.array_except("paths", "shown").alias("missing"))
    # One row for each path of each shape, and one with the shape's count.
    rows = missing.select("component_id", F.explode(F.array_prepend("missing", F.lit(None).cast("string"))).alias("path"),
                          "n", F.when(F.size("missing") == 0, F.col("n")).otherwise(0).alias("covered"))
    by_path = rows.groupBy("component_id", "path").agg(
        F.sum(F.when(F.col("path").isNull(), F.col("n"))).alias("n"), F.sum("covered").alias("covered"))
    return by_path.groupBy("component_id").agg(
        F.sum("n").alias("n_configs"), F.sum("covered").alias("n_covered"), F.count("path").alias("n_missing_paths"))


def traceable_values(attempts: DataFrame, configurations: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Texts in generated records that only one project's configurations hold.

    Only the lowest and the highest project of each text are kept, so a text in very many
    configurations is folded in the map tasks."""
    from confsift.functions.udfs import example_strings, spread, string_values
    owners = configurations.where("project_id is not null").select("config_id", "project_id")
    texts = (configurations.where("project_id is not null").select("project_id", F.col("config_json").alias("text"))
             .unionByName(config_rows.join(owners, "config_id").select("project_id", F.col("config_row_json").alias("text"))))
    held = spread(texts.where("text is not null")).select("project_id", F.explode(F.array_distinct(string_values("text"))).alias("value"))
    traceable = (held.where(~F.col("value").isin(PLACEHOLDERS))
                 .groupBy("value").agg(F.min("project_id").alias("project_id"), F.max("project_id").alias("last"))
                 .where("project_id = last").drop("last"))
    used = (spread(document_lines(attempts)).select("doc_id", "line_no", F.explode(example_strings("line")).alias("value"))
            .groupBy("doc_id", "line_no", "value").agg(F.count(F.lit(1)).cast("int").alias("n_uses")))
    return used.join(traceable, "value").select("doc_id", "line_no", "value", "project_id", "n_uses")
