"""Discovery, payloads and examples for users without a warehouse: a flat CSV snapshot and a policy are enough.

Ids, listings and latest runs are taken as the records of ``read_snapshot`` have them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators import examples, payload, sanitize
from confsift.operators.anonymous import telling_words
from confsift.operators.discovery import discovered_configurations
from confsift.operators.items import eligible_item_rows, non_empty_config
from confsift.operators.ordinal import number_rows
from confsift.operators.samples import build_samples
from confsift.plans.build import write_examples
from confsift.policy import Policy
from confsift.sources.shared import shared_table
from confsift.sources.snapshot import project_of


def split_records(flat: DataFrame, only_working: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Configurations (with their ids and listing), their latest runs, and their rows. With ``only_working``, configurations
    that no fetch may return are left out: those that are empty or whose latest run did not succeed.

    The CSV text is parsed once. Records and configurations are written, as later steps read them many times, and mostly a
    few columns only."""
    records = shared_table(flat, "snapshot-records")
    configurations = (records.drop("row_id", "config_row_json").dropDuplicates(["config_id"])
                      .withColumn("project_id", project_of(F.col("config_id"))))
    if only_working:
        configurations = configurations.where(non_empty_config(F.col("config_json")) & (F.col("job_status") == "success"))
    configurations = shared_table(configurations, "snapshot-configurations")
    runs = configurations.where("job_status is not null").select("config_id", "job_id", "job_start_at", "job_status")
    rows = records.where("row_id is not null").select("config_id", "row_id", "config_row_json")
    return configurations.drop("job_id", "job_start_at", "job_status"), runs, rows


def snapshot_payloads(flat: DataFrame, policy: Policy, max_chars: int = payload.DEFAULT_MAX_CHARS) -> DataFrame:
    """One budgeted payload for each component worth sampling. Components are numbered by their greatest
    listing, descending with NULL last, then by id."""
    configurations, runs, config_rows = split_records(flat, only_working=True)
    found = (discovered_configurations(configurations, runs, policy)
             .groupBy("component_id").agg(F.max("component_listing").alias("listing")))
    numbered = number_rows(found, [], [F.col("listing").desc_nulls_last(), F.col("component_id").asc()], "position")
    payloads = payload.fetch_all_payloads(numbered, eligible_item_rows(configurations, runs, config_rows, policy),
                                          configurations, config_rows, max_chars)
    return numbered.join(payloads, "component_id").select("position", "component_id", "status", "n_items", "payload")


def snapshot_examples(flat: DataFrame, policy: Policy, out_dir: str) -> DataFrame:
    """The training record of each sample: component_id, sample_no, config_id, row_id, record. Every component's
    example file and page are written to ``out_dir``, replacing older ones."""
    configurations, runs, config_rows = split_records(flat)
    found = discovered_configurations(configurations, runs, policy).select("component_id").distinct()
    samples, _ = build_samples(found, configurations, runs, config_rows, policy)
    records = shared_table(sanitize.training_records(sanitize.sanitize_configs(
        sanitize.with_sample_texts(samples, configurations, config_rows), telling_words(configurations, config_rows))), "records")
    docs = sanitize.documents(records)
    pages = examples.render_pages(docs.select("component_id", F.col("text").alias("body")), [])
    write_examples(shared_table(docs.join(pages, "component_id"), "documents"), out_dir)
    return records
