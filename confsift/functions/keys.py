"""Split the composite warehouse keys.

``project_id`` is ``<project>_<stack>`` and ``component_key`` is ``<component>_<stack>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_id(project_id: Column) -> Column:
    """Second ``_``-separated token of the project id; ``''`` when there is none."""
    return F.split_part(project_id, F.lit("_"), F.lit(2))


def component_id(component_key: Column, stack: Column) -> Column:
    """The component key with every ``_<stack>`` removed, wherever it stands.

    With an empty stack every underscore goes, as the warehouse query does.
    """
    return F.replace(component_key, F.concat(F.lit("_"), stack), F.lit(""))


def with_component_ids(configurations):
    """Add ``stack_id`` and ``component_id`` to a configurations DataFrame that lacks them."""
    if {"stack_id", "component_id"} <= set(configurations.columns):
        return configurations
    return (configurations
            .withColumn("stack_id", stack_id(F.col("project_id")))
            .withColumn("component_id", component_id(F.col("component_key"), F.col("stack_id"))))
