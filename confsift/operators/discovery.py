"""Discovery: which components are worth sampling, and why others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators.items import working_configurations
from confsift.operators.ordinal import number_rows
from confsift.policy import Policy

def discovery_order():
    """Origin and listing descending (NULLs last), then id ascending."""
    return [F.col("component_origin").desc_nulls_last(),
            F.col("component_listing").desc_nulls_last(),
            F.col("component_id").asc()]


def discovered_configurations(configurations: DataFrame, jobs: DataFrame | None, policy: Policy,
                              latest: DataFrame | None = None) -> DataFrame:
    """Working configurations that pass every discovery rule of the policy."""
    working = working_configurations(configurations, jobs, latest)
    return policy.with_reason(working).where(F.col("reason") == "kept").drop("reason")


def discover_components(configurations: DataFrame, jobs: DataFrame | None, components: DataFrame,
                        policy: Policy, latest: DataFrame | None = None) -> DataFrame:
    """Distinct (component_id, listing, origin) of discovered configurations, numbered
    by origin and listing descending (NULLs last) and id ascending. An id whose
    catalogue data differs between stacks appears more than once."""
    comp = components.select("component_key", "component_listing", "component_origin")
    rows = (discovered_configurations(configurations, jobs, policy, latest)
            .select("component_key", "component_id")
            .join(comp, "component_key", "left")
            .select("component_id", "component_listing", "component_origin")
            .distinct())
    return (number_rows(rows, [], discovery_order(), "ordinal")
            .select("ordinal", "component_id", "component_listing", "component_origin"))


def discovered_ids(discovered: DataFrame) -> DataFrame:
    """Distinct ids of a discovery result, with the ordinal of each id's first row."""
    return discovered.groupBy("component_id").agg(F.min("ordinal").alias("first_ordinal"))


def policy_exclusions(configurations: DataFrame, jobs: DataFrame, policy: Policy) -> DataFrame:
    """For working configurations, the first discovery rule that drops each
    (component, stack, type), or 'kept'."""
    groups = (working_configurations(configurations, jobs)
              .groupBy("component_id", "stack_id", "component_type")
              .agg(F.count(F.lit(1)).alias("n_configurations")))
    return policy.with_reason(groups).select("component_id", "stack_id", "component_type", "reason", "n_configurations")


def ambiguous_components(discovered: DataFrame) -> DataFrame:
    """Ids that discovery returns more than once, with their distinct listings."""
    return (discovered.groupBy("component_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("component_listing")).alias("listings"))
            .where(F.col("n_rows") >= 2))


# The same results as SQL statements (DuckDB dialect) over views named after the input tables, for tests.
LATEST_JOB_CTE = """
latest AS (
  SELECT config_id, job_id, job_start_at, job_status FROM (
    SELECT *, row_number() OVER (
      PARTITION BY config_id
      ORDER BY (coalesce(job_start_at, '') <> '') DESC, coalesce(job_start_at, '') DESC, job_id DESC) AS rn
    FROM jobs WHERE config_id IS NOT NULL) WHERE rn = 1),
keyed AS (
  SELECT c.*, replace(c.component_key, '_' || s.stack_id, '') AS component_id, s.stack_id
  FROM configurations c, LATERAL (SELECT split_part(c.project_id, '_', 2) AS stack_id) s)"""

DISCOVER_COMPONENTS_SQL = f"""
WITH {LATEST_JOB_CTE},
d AS (
  SELECT DISTINCT k.component_id, cat.component_listing, cat.component_origin
  FROM keyed k JOIN latest l USING (config_id)
  LEFT JOIN components cat ON cat.component_key = k.component_key
  WHERE l.job_status = 'success' AND k.config_json IS NOT NULL AND k.config_json NOT IN ('', '{{}}')
    AND k.stack_id IN (SELECT value FROM policy_lists WHERE list_name = 'allow_stack')
    AND k.component_id IS NOT NULL
    AND k.component_id NOT IN (SELECT value FROM policy_lists WHERE list_name = 'deny_component')
    AND k.component_type IS NOT NULL
    AND k.component_type NOT IN (SELECT value FROM policy_lists WHERE list_name = 'deny_type')
    AND NOT EXISTS (SELECT 1 FROM policy_lists p
                    WHERE p.list_name = 'deny_pattern' AND lower(k.component_id) LIKE lower(p.value)))
SELECT CAST(row_number() OVER (ORDER BY component_origin DESC NULLS LAST,
                                        component_listing DESC NULLS LAST, component_id) AS INTEGER) AS ordinal,
       component_id, component_listing, component_origin
FROM d
"""

AMBIGUOUS_COMPONENTS_SQL = f"""
SELECT component_id, count(*) AS n_rows,
       list_sort(list_distinct(list(component_listing) FILTER (WHERE component_listing IS NOT NULL))) AS listings
FROM ({DISCOVER_COMPONENTS_SQL}) d GROUP BY component_id HAVING count(*) >= 2
"""
