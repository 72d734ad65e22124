"""A flat CSV snapshot of pre-joined configuration records, and its way back.

The snapshot has twelve text columns: one row per configuration and child row, with
the configuration's latest run when it has one. It is written by parallel tasks as a
folder of CSV parts (header, quotes when needed, inner quotes doubled, line breaks kept
inside quotes, NULL as an empty field) and read back with an explicit all-text schema.
Reading it splits the flat records back into the four warehouse tables; the run is
the latest one only, so the jobs table read back holds one run per configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.functions.keys import with_component_ids
from confsift.operators.items import distinct_rows
from confsift.operators.latest import latest_jobs

SNAPSHOT_COLUMNS = ["config_id", "stack_id", "component_id", "component_type", "config_name", "config_json",
                    "component_listing", "row_id", "config_row_json", "job_id", "job_start_at", "job_status"]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS])
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def snapshot_records(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                     components: DataFrame) -> DataFrame:
    """Every configuration with its latest run (if any) and each distinct child row."""
    comp = components.select("component_key", "component_listing")
    return (with_component_ids(configurations)
            .join(latest_jobs(jobs, with_counts=False), "config_id", "left")
            .join(distinct_rows(config_rows), "config_id", "left")
            .join(comp, "component_key", "left")
            .select(*SNAPSHOT_COLUMNS))


def write_snapshot(records: DataFrame, path: str) -> None:
    records.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The flat records, every column as text, empty fields as NULL."""
    raw = spark.read.schema(SNAPSHOT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS])


def project_of(config_id: Column) -> Column:
    """The project that a configuration's id begins with."""
    return F.array_join(F.slice(F.split(config_id, "_"), 1, 2), "_")


def split_snapshot(flat: DataFrame) -> dict[str, DataFrame]:
    """The four warehouse tables rebuilt from flat records."""
    configurations = (flat.dropDuplicates(["config_id"])
                      .select("config_id", project_of(F.col("config_id")).alias("project_id"),
                              F.concat(F.col("component_id"), F.lit("_"), F.col("stack_id")).alias("component_key"),
                              "component_type", "config_name", "config_json"))
    jobs = (flat.where(F.col("job_id").isNotNull()).dropDuplicates(["job_id"])
            .select("job_id", "config_id", "job_start_at", "job_status"))
    config_rows = (flat.where(F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
                   .select("row_id", "config_id", "config_row_json"))
    components = (flat.select(F.concat(F.col("component_id"), F.lit("_"), F.col("stack_id")).alias("component_key"),
                              "component_listing")
                  .where(F.col("component_key").isNotNull()).dropDuplicates(["component_key"])
                  .withColumn("component_origin", F.lit(None).cast("string")))
    return {"configurations": configurations, "jobs": jobs, "config_rows": config_rows, "components": components}
