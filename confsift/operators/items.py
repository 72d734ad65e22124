"""Configurations joined to their latest run, child rows and catalogue entry.

An *item* is one configuration with one of its child rows, or the configuration alone
when it has none. Items of working configurations on allowed stacks are what a fetch
may return; they are ranked newest first within their component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsift.functions.keys import with_component_ids
from confsift.operators.latest import latest_jobs
from confsift.operators.ordinal import number_rows
from confsift.policy import Policy

ENRICHED_COLUMNS = ["config_id", "stack_id", "component_id", "component_type", "config_name",
                    "config_json", "component_listing", "component_origin", "row_id",
                    "config_row_json", "job_id", "job_start_at", "job_status"]


def non_empty_config(config_json: Column) -> Column:
    """Drops NULL and the exact texts '' and '{}' ('{ }' passes)."""
    return config_json.isNotNull() & ~config_json.isin("", "{}")


def distinct_rows(config_rows: DataFrame) -> DataFrame:
    """Child rows once each; rows sharing a row id are copies."""
    return (config_rows.where(F.col("config_id").isNotNull())
            .dropDuplicates(["row_id"])
            .select("config_id", "row_id", "config_row_json"))


def enriched_items(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                   components: DataFrame) -> DataFrame:
    """The flat 13-column view: configurations with a run, their rows and catalogue data."""
    cfg = with_component_ids(configurations)
    latest = latest_jobs(jobs, with_counts=False)
    comp = components.select("component_key", "component_listing", "component_origin")
    return (cfg.join(latest, "config_id", "inner")
            .join(distinct_rows(config_rows), "config_id", "left")
            .join(comp, "component_key", "left")
            .select(*ENRICHED_COLUMNS))


def working_configurations(configurations: DataFrame, jobs: DataFrame | None,
                           latest: DataFrame | None = None) -> DataFrame:
    """Configurations whose latest run succeeded and whose JSON is not empty, with
    ``stack_id``, ``component_id`` and the latest run's columns. An older success never
    rescues a newer failure: the status is tested after picking the latest run.
    ``latest`` may be given instead of ``jobs`` (e.g. kept current by a stream)."""
    cfg = with_component_ids(configurations).where(non_empty_config(F.col("config_json")))
    latest = latest if latest is not None else latest_jobs(jobs, with_counts=False)
    latest = latest.select("config_id", "job_id", "job_start_at", "job_status").where(
        F.col("job_status") == "success")
    return cfg.join(latest, "config_id", "inner")


def eligible_configurations(configurations: DataFrame, jobs: DataFrame, policy: Policy) -> DataFrame:
    """Working configurations on allowed stacks (no deny-list applies)."""
    return policy.on_allowed_stacks(working_configurations(configurations, jobs))


def item_order() -> list[Column]:
    """Newest first; NULL or empty start last; then config id, then row id (NULL first)."""
    started = F.coalesce(F.col("job_start_at") != F.lit(""), F.lit(False))
    return [started.desc(), F.col("job_start_at").desc_nulls_last(),
            F.col("config_id").asc(), F.col("row_id").asc_nulls_first()]


def eligible_item_rows(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                       policy: Policy, columns: list[str] | None = None) -> DataFrame:
    """Items of eligible configurations, unranked, with the requested extra columns."""
    extra = columns or []
    cfg = eligible_configurations(configurations, jobs, policy).select(
        "component_id", "config_id", "job_start_at", *[c for c in extra if c != "config_row_json"])
    rows = distinct_rows(config_rows)
    if "config_row_json" not in extra:
        rows = rows.select("config_id", "row_id")
    return cfg.join(rows, "config_id", "left")


def rank_items(items: DataFrame) -> DataFrame:
    """Add ``item_rank`` (1 = newest) within each component."""
    return number_rows(items, ["component_id"], item_order(), "item_rank")


def eligible_items(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                   policy: Policy) -> DataFrame:
    ranked = rank_items(eligible_item_rows(configurations, jobs, config_rows, policy))
    return ranked.select("component_id", "item_rank", "config_id", "row_id", "job_start_at")


ELIGIBLE_ITEMS_SQL = """
WITH latest AS (
  SELECT config_id, job_id, job_start_at, job_status FROM (
    SELECT *, row_number() OVER (
      PARTITION BY config_id
      ORDER BY (coalesce(job_start_at, '') <> '') DESC, coalesce(job_start_at, '') DESC, job_id DESC) AS rn
    FROM jobs WHERE config_id IS NOT NULL) WHERE rn = 1),
keyed AS (
  SELECT c.*, replace(c.component_key, '_' || split_part(c.project_id, '_', 2), '') AS component_id,
         split_part(c.project_id, '_', 2) AS stack_id
  FROM configurations c),
rows AS (SELECT DISTINCT row_id, config_id FROM config_rows WHERE config_id IS NOT NULL),
items AS (
  SELECT k.component_id, k.config_id, r.row_id, l.job_start_at
  FROM keyed k JOIN latest l USING (config_id) LEFT JOIN rows r ON r.config_id = k.config_id
  WHERE l.job_status = 'success' AND k.config_json IS NOT NULL AND k.config_json NOT IN ('', '{}')
    AND k.stack_id IN (SELECT value FROM policy_lists WHERE list_name = 'allow_stack'))
SELECT component_id,
       CAST(row_number() OVER (PARTITION BY component_id
            ORDER BY (coalesce(job_start_at, '') <> '') DESC, job_start_at DESC, config_id,
                     row_id NULLS FIRST) AS INTEGER) AS item_rank,
       config_id, row_id, job_start_at
FROM items
"""
