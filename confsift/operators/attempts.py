"""Choosing among generation attempts.

For each run and component, the first valid attempt among attempts 1..5 is kept; if
none is valid, the last considered attempt is kept anyway, flagged invalid. This is a
min/max over structs in one hash aggregation, with no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators.validate import distinct_documents, verdict

MAX_ATTEMPTS = 5


def choose_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, with_text: bool = False) -> DataFrame:
    v = verdict(F.col("text"))
    docs = (distinct_documents(attempts)
            .where(F.col("component_id").isNotNull() & F.col("attempt").between(1, max_attempts))
            .select("run_id", "component_id", "attempt", "doc_id", v["is_valid"].alias("is_valid"),
                    v["status"].alias("status"), *(["text"] if with_text else [])))
    fields = ["attempt", "doc_id", "is_valid", "status"] + (["text"] if with_text else [])
    agg = docs.groupBy("run_id", "component_id").agg(
        F.min(F.when(F.col("is_valid"), F.struct(*fields))).alias("first_valid"),
        F.max(F.struct(*fields)).alias("last"))
    chosen = F.coalesce(F.col("first_valid"), F.col("last"))
    return agg.select("run_id", "component_id", chosen["attempt"].cast("int").alias("chosen_attempt"),
                      chosen["doc_id"].alias("doc_id"), chosen["is_valid"].alias("is_valid"),
                      chosen["status"].alias("status"),
                      *([chosen["text"].alias("text")] if with_text else []))


def attempt_outcomes(chosen: DataFrame) -> DataFrame:
    first = (F.col("chosen_attempt") == 1) & F.col("is_valid")
    retry = (F.col("chosen_attempt") > 1) & F.col("is_valid")
    return chosen.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.count(F.when(first, 1)).alias("n_first"),
        F.count(F.when(retry, 1)).alias("n_retry"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("n_failed"))
