"""Publish the documents of generation runs to the output folder, as example files and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators import examples
from confsift.operators.attempts import choose_attempts
from confsift.plans.build import write_examples
from confsift.sources.plain_files import read_files
from confsift.sources.shared import shared_table


def publish_runs(attempts: DataFrame, discovered: DataFrame, out_dir: str) -> DataFrame:
    """Write what the runs chose for discovered components that have no example file in ``out_dir`` yet.

    Runs follow one another by when they began. A component's first run gives its file, valid or not, and its
    page, which replaces an older one; later runs find it done. So the earliest run of each component decides, whatever
    the number of runs. Ids with '/' can't name a file and are left out.

    Returns the folder's files afterwards: file_name, body, run_id (NULL if they were there before)."""
    spark = attempts.sparkSession
    began = attempts.groupBy("run_id").agg(F.min("generated_at").alias("began"))
    done = read_files(spark, out_dir).select("file_name")
    first = (choose_attempts(attempts, with_text=True).join(began, "run_id").where(~F.col("component_id").contains("/"))
             .join(discovered.select("component_id"), "component_id", "left_semi")
             .withColumn("file_name", examples.output_file_name(F.col("component_id"))).join(done, "file_name", "left_anti")
             .groupBy("component_id").agg(F.min(F.struct("began", "run_id", F.coalesce("text", F.lit("")).alias("text"))).alias("run"))
             .select("component_id", "run.run_id", "run.text"))
    first = shared_table(first, "published")  # the folder is about to change
    pages = examples.render_pages(first.select("component_id", F.col("text").alias("body")), [])
    write_examples(shared_table(first.join(pages, "component_id"), "published-pages"), out_dir)
    names = F.explode(F.array(examples.output_file_name(F.col("component_id")), F.concat("component_id", F.lit(".md"))))
    return read_files(spark, out_dir).join(first.select(names.alias("file_name"), "run_id"), "file_name", "left")
