"""What settings a component has, learned from its working configurations, and records that invent others.

Texts are read once and turned into counts for each key path. These fold in the map tasks, so what
moves grows with the number of different keys, not with the number of configurations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.operators.items import distinct_rows, eligible_configurations
from confsift.operators.validate import document_lines
from confsift.policy import Policy
from confsift.sources.shared import shared_table


def component_schemas(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame, policy: Policy) -> DataFrame:
    """Per component, part ('config' or 'row') and key path: the types of its values and of the elements of its
    arrays, whether every object that could hold the key does, and how many texts have it."""
    from confsift.functions.keyfacts import object_keys, type_names
    from confsift.functions.udfs import spread
    working = eligible_configurations(configurations, jobs, policy)
    rows = working.select("component_id", "config_id").join(distinct_rows(config_rows), "config_id")
    texts = (working.select("component_id", F.lit("config").alias("part"), F.col("config_json").alias("text"))
             .unionByName(rows.select("component_id", F.lit("row").alias("part"), F.col("config_row_json").alias("text"))))
    facts = (spread(texts.where(F.ltrim("text", F.lit(" \t\r\n")).startswith("{")))
             .select("component_id", "part", F.inline(object_keys("text"))))
    keys = facts.groupBy("component_id", "part", "path").agg(
        F.bit_or("types").alias("types"), F.bit_or("item_types").alias("item_types"), F.sum("n_values").alias("n_values"),
        F.sum("n_objects").alias("n_objects"), F.count(F.lit(1)).alias("n_texts"))
    keys = shared_table(keys, "component-keys")
    # The objects that could hold a key are those at the path above it.
    holders = keys.select(F.col("component_id").alias("of"), F.col("part").alias("in"), F.col("path").alias("above"),
                          F.col("n_objects").alias("n_holders"))
    above = F.slice("path", F.lit(1), F.size("path") - 1)
    held = keys.where(F.size("path") > 0).join(
        holders, F.col("component_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")) & (above == F.col("above")))
    return held.select("component_id", "part", "path", type_names(F.col("types")).alias("types"), type_names(F.col("item_types")).alias("item_types"),
                       (F.col("n_values") == F.col("n_holders")).alias("is_required"), "n_texts")


def invented_settings(attempts: DataFrame, schemas: DataFrame) -> DataFrame:
    """Key paths in generated records that no working configuration of the document's component has
    ('unknown_key', only the topmost of each), or whose value has a type that none has there ('other_type').

    ``schemas`` is the result of ``component_schemas``; documents of components without one are left out."""
    from confsift.functions.keyfacts import example_keys, type_names
    from confsift.functions.udfs import spread
    known = schemas.where("component_id is not null")
    judged = known.where("part = 'config'").select("component_id").distinct()
    lines = spread(document_lines(attempts, ["component_id"]).join(judged, "component_id", "left_semi"))
    part = F.explode(F.array(F.lit("config"), F.lit("row"))).alias("part")
    example = F.when(F.col("part") == "config", "config_example").otherwise("config_row_example")
    used = (lines.select("doc_id", "line_no", "component_id", "line", part)
            .select("doc_id", "line_no", "component_id", "part", F.inline(example_keys("line", example)))
            .where(F.size("path") > 0)
            .select("doc_id", "line_no", "component_id", "part", "path", type_names(F.col("types")).alias("used_types"),
                    F.slice("path", F.lit(1), F.size("path") - 1).alias("above")))
    by_path = known.select("component_id", "part", "path", "types")
    parents = known.select("component_id", "part", F.col("path").alias("above"), F.lit(True).alias("is_above_known"))
    checked = used.join(by_path, ["component_id", "part", "path"], "left").join(parents, ["component_id", "part", "above"], "left")
    problem = (F.when(F.col("types").isNotNull(), F.when(F.size(F.array_except("used_types", "types")) > 0, "other_type"))
               .when((F.size("above") == 0) | F.col("is_above_known"), "unknown_key"))
    return checked.select("doc_id", "line_no", "part", "path", problem.alias("problem")).where("problem is not null")
