"""Scan the warehouse tables the curation jobs read.

Every table of the configuration warehouse is read with its named columns as text,
whatever type the storage layer chose, so that comparisons and ordering follow the
text exactly as loaded. Column pruning and filters still reach the Parquet scan,
because the casts are no-ops for columns already stored as strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each input table that are read as text.
TEXT_COLUMNS = {
    "configurations": ["config_id", "project_id", "component_key", "component_type",
                       "config_name", "config_json", "is_deleted"],
    "jobs": ["job_id", "config_id", "job_start_at", "job_status"],
    "config_rows": ["row_id", "config_id", "config_row_json"],
    "components": ["component_key", "component_listing", "component_origin"],
    "policy_lists": ["list_name", "value"],
}

# Tables of the same columns as others.
TEXT_COLUMNS |= {"rollout_configurations": TEXT_COLUMNS["configurations"], "rollout_jobs": TEXT_COLUMNS["jobs"]}

# Prefix of a data_dir that names a database of the session's catalog instead of a folder.
CATALOG_PREFIX = "catalog:"

# Columns kept with their stored type.
TYPED_COLUMNS = {
    "jobs": ["loaded_at"],
    "rollout_jobs": ["loaded_at"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``<data_dir>/<name>.parquet`` (a file or a folder of files),
    or, when ``data_dir`` is ``catalog:<database>``, the catalog table
    ``<database>.<name>``."""
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.read.table(f"{data_dir[len(CATALOG_PREFIX):]}.{name}")
    else:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return as_text(df, name)


def as_text(df: DataFrame, name: str) -> DataFrame:
    """The table's named columns as text, typed columns kept."""
    if name in TEXT_COLUMNS:
        cols = [F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS[name]]
        cols += [F.col(c) for c in TYPED_COLUMNS.get(name, []) if c in df.columns]
        df = df.select(*cols)
    return df


@dataclass
class Tables:
    """Lazily opened input tables of one warehouse extract."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        """The table's location, for streams and for naming job folders."""
        if self.data_dir.startswith(CATALOG_PREFIX):
            ident = f"{self.data_dir[len(CATALOG_PREFIX):]}.{name}"
            return self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'") \
                .first()["data_type"]
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    @property
    def configurations(self) -> DataFrame:
        return self.get("configurations")

    @property
    def jobs(self) -> DataFrame:
        return self.get("jobs")

    @property
    def config_rows(self) -> DataFrame:
        return self.get("config_rows")

    @property
    def components(self) -> DataFrame:
        return self.get("components")

    @property
    def policy_lists(self) -> DataFrame:
        return self.get("policy_lists")

    @property
    def fetch_requests(self) -> DataFrame:
        return self.get("fetch_requests")

    @property
    def attempts(self) -> DataFrame:
        return self.get("attempts")

    @property
    def example_files(self) -> DataFrame:
        return self.get("example_files")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
