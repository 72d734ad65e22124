"""The newest run of every configuration.

Latest run: the greatest ``job_start_at`` text, NULL and ``''`` counting oldest, ties
broken by the greatest ``job_id``. This is a max over a struct, computed as a hash
aggregate: every task reduces its own rows first, so a configuration that runs every
minute (a tenth of all jobs) never lands in one task as raw rows. Copies of a job row
change neither the max nor the distinct run count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_COLUMNS = ["job_id", "job_start_at", "job_status"]


def run_order_key(job_start_at: Column, job_id: Column) -> list[Column]:
    """Struct fields that order runs from oldest to newest."""
    started = F.coalesce(job_start_at != F.lit(""), F.lit(False))
    return [started.alias("started"), F.coalesce(job_start_at, F.lit("")).alias("start_text"),
            F.coalesce(job_id, F.lit("")).alias("job_key")]


def latest_jobs(jobs: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per non-NULL ``config_id``: the latest run's id, start and status and,
    optionally, ``n_runs`` (distinct job ids)."""
    key = run_order_key(F.col("job_start_at"), F.col("job_id"))
    newest = F.max(F.struct(*key, *[F.col(c) for c in LATEST_COLUMNS])).alias("latest")
    aggs = [newest]
    if with_counts:
        aggs.append(F.count_distinct("job_id").alias("n_runs"))
    out = (jobs.where(F.col("config_id").isNotNull())
           .groupBy("config_id").agg(*aggs)
           .select("config_id", *[F.col(f"latest.{c}").alias(c) for c in LATEST_COLUMNS],
                   *(["n_runs"] if with_counts else [])))
    return out
