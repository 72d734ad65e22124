"""The output folder: what is done, what is pending, and what no longer belongs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators.discovery import DISCOVER_COMPONENTS_SQL, discovered_ids
from confsift.operators.examples import file_component_id, output_file_name
from confsift.operators.ordinal import number_rows


def resume_worklist(discovered: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Discovered ids without an output file (exact name, any body), numbered in
    discovery order of each id's first row."""
    ids = discovered_ids(discovered).withColumn("file_name", output_file_name(F.col("component_id")))
    pending = ids.join(existing_files.select("file_name"), "file_name", "left_anti")
    return (number_rows(pending, [], [F.col("first_ordinal").asc()], "position")
            .select("component_id", "position"))


def stale_example_files(discovered: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Files that are not the output of a discovered component, and why."""
    ids = discovered.select("component_id").distinct().withColumn("discovered", F.lit(True))
    files = existing_files.select("file_name", file_component_id(F.col("file_name")).alias("component_id"))
    joined = files.join(ids, "component_id", "left")
    reason = (F.when(F.col("component_id").isNull(), F.lit("unrecognised"))
              .when(F.col("discovered").isNull(), F.lit("not_discovered")))
    return (joined.select("file_name", "component_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# The same results as SQL statements (DuckDB dialect), built on the discovery statement, for tests.
RESUME_WORKLIST_SQL_TEMPLATE = """
WITH d AS ({discover}),
ids AS (SELECT component_id, min(ordinal) AS first_ordinal FROM d GROUP BY component_id)
SELECT component_id, CAST(row_number() OVER (ORDER BY first_ordinal) AS INTEGER) AS position FROM ids
WHERE 'sample_data_' || component_id || '.jsonl' NOT IN (SELECT file_name FROM example_files)
"""

STALE_EXAMPLE_FILES_SQL_TEMPLATE = """
WITH d AS ({discover}),
f AS (SELECT file_name,
             CASE WHEN regexp_matches(file_name, '^sample_data_(.+)\\.jsonl$')
                  THEN regexp_extract(file_name, '^sample_data_(.+)\\.jsonl$', 1) END AS component_id
      FROM example_files)
SELECT file_name, component_id,
       CASE WHEN component_id IS NULL THEN 'unrecognised' ELSE 'not_discovered' END AS reason
FROM f WHERE component_id IS NULL OR component_id NOT IN (SELECT component_id FROM d)
"""

RESUME_WORKLIST_SQL = RESUME_WORKLIST_SQL_TEMPLATE.format(discover=DISCOVER_COMPONENTS_SQL)
STALE_EXAMPLE_FILES_SQL = STALE_EXAMPLE_FILES_SQL_TEMPLATE.format(discover=DISCOVER_COMPONENTS_SQL)
