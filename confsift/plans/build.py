"""Build example sets and pages for every pending component, in one plan.

Steps: discover components; drop those that already have an output file (resume);
fetch each pending component's budgeted payload and select diverse samples, fetching
further payloads where one yields too few; sanitise them; emit JSONL records; check each component's document;
render its page; write pages first and JSONL last, so a JSONL file marks a component
as done only once its page exists. Components whose document fails the check, or that
have no samples, write nothing and stay pending.

The pending list is checkpointed before anything is written: the resume check reads
the output folder, and a recomputation after the writes would otherwise see every
component as done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.operators import examples, outputs, payload, sanitize, selection
from confsift.operators.anonymous import telling_words
from confsift.operators.discovery import discover_components
from confsift.operators.samples import build_samples
from confsift.operators.validate import verdict
from confsift.policy import Policy
from confsift.session import ensure_checkpoint_dir
from confsift.sources.plain_files import read_files, write_files
from confsift.sources.tables import Tables


@dataclass(frozen=True)
class BuildSettings:
    max_chars: int = payload.DEFAULT_MAX_CHARS
    n_samples: int = selection.DEFAULT_SAMPLES


def pending_components(spark: SparkSession, tables: Tables, policy: Policy, out_dir: str,
                       existing_files: DataFrame | None = None) -> DataFrame:
    """Discovered components without an output file, checkpointed."""
    discovered = discover_components(tables.configurations, tables.jobs, tables.components, policy)
    existing = read_files(spark, out_dir)
    if existing_files is not None:
        existing = existing.unionByName(existing_files.select("file_name", "body"))
    ensure_checkpoint_dir(spark)
    return outputs.resume_worklist(discovered, existing).checkpoint()


def write_examples(done: DataFrame, out_dir: str) -> None:
    """Write each component's page (markdown) and then its example file (text)."""
    name = F.col("component_id")
    write_files(done.select(F.concat(name, F.lit(".md")).alias("file_name"), F.col("markdown").alias("body")), out_dir)
    write_files(done.select(examples.output_file_name(name).alias("file_name"), F.col("text").alias("body")), out_dir)


def build_examples(spark: SparkSession, tables: Tables, policy: Policy, out_dir: str,
                   existing_files: DataFrame | None = None,
                   settings: BuildSettings = BuildSettings()) -> DataFrame:
    """Run the whole curation for pending components and write their outputs.

    Returns one row per component that was pending at the start: its position, the
    first fetch's status, how many items were fetched in all, how many records were emitted, the
    checker's verdict, and whether its files were written.
    """
    pending = pending_components(spark, tables, policy, out_dir, existing_files)
    samples, fetches = build_samples(pending, tables.configurations, tables.jobs, tables.config_rows, policy,
                                     settings.n_samples, settings.max_chars)
    fetched = fetches.groupBy("component_id").agg(F.min_by("status", "fetch_no").alias("fetch_status"),
                                                  F.sum("n_items").cast("int").alias("n_fetched"))
    records = sanitize.training_records(sanitize.sanitize_configs(
        sanitize.with_sample_texts(samples, tables.configurations, tables.config_rows),
        telling_words(tables.configurations, tables.config_rows)))
    docs = sanitize.documents(records)
    v = verdict(F.col("text"))
    checked = docs.select("component_id", "text", "n_records", v["is_valid"].alias("is_valid"),
                          v["status"].alias("check_status"))
    pages = examples.render_pages(checked.where("is_valid").select("component_id", F.col("text").alias("body")), [])
    result = (pending
              .join(fetched, "component_id", "left")
              .join(checked, "component_id", "left")
              .join(pages.select("component_id", "markdown"), "component_id", "left")
              .withColumn("written", F.coalesce(F.col("is_valid"), F.lit(False))))
    result = result.checkpoint()
    done = result.where("written")
    write_examples(done, out_dir)
    return result.select("component_id", "position", F.coalesce("fetch_status", F.lit("not_found")).alias("fetch_status"),
                         "n_fetched",
                         F.coalesce("n_records", F.lit(0)).cast("int").alias("n_records"),
                         F.coalesce("check_status", F.lit("no_samples")).alias("check_status"), "written")
