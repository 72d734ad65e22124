"""The curation policy: which stacks, components and types discovery keeps.

The lists are kept in the ``policy_lists`` table (list_name, value) and joined on their values,
so they may have any length; Spark broadcasts them while they are small. Only the deny patterns,
which people write by hand, are read into the plan, as one regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Policy:
    lists: DataFrame
    deny_patterns: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, policy_lists: DataFrame) -> "Policy":
        lists = policy_lists.select("list_name", "value").where("value is not null")
        patterns = lists.where(F.col("list_name") == "deny_pattern").select("value").distinct().collect()
        return cls(lists, tuple(sorted(r["value"] for r in patterns)))

    def values(self, list_name: str) -> DataFrame:
        """The distinct values of one list, in the column ``listed``."""
        return self.lists.where(F.col("list_name") == list_name).select(F.col("value").alias("listed")).distinct()

    def on_allowed_stacks(self, configurations: DataFrame) -> DataFrame:
        return configurations.join(self.values("allow_stack"), F.col("stack_id") == F.col("listed"), "left_semi")

    def with_listed(self, df: DataFrame, column: str, list_name: str, flag: str) -> DataFrame:
        """Add ``flag``: whether the column's value is in the list."""
        return (df.join(self.values(list_name), F.col(column) == F.col("listed"), "left")
                .withColumn(flag, F.col("listed").isNotNull()).drop("listed"))

    def with_reason(self, df: DataFrame) -> DataFrame:
        """Add ``reason``: the first discovery rule that drops a configuration, or 'kept'.

        One CASE expression rather than a chain of conjuncts: the optimizer infers
        constraints from every conjunct over the derived id, which grows
        combinatorially with the number of rules.
        """
        flagged = self.with_listed(df, "stack_id", "allow_stack", "__stack")
        flagged = self.with_listed(flagged, "component_id", "deny_component", "__component")
        flagged = self.with_listed(flagged, "component_type", "deny_type", "__type")
        reason = (F.when(F.col("component_id").isNull(), F.lit("null_id"))
                  .when(~F.col("__stack"), F.lit("stack"))
                  .when(F.col("__component"), F.lit("denied_id"))
                  .when(F.col("component_type").isNull() | F.col("__type"), F.lit("denied_type"))
                  .when(self.pattern_denied(F.col("component_id")), F.lit("test_pattern"))
                  .otherwise(F.lit("kept")))
        return flagged.withColumn("reason", reason).drop("__stack", "__component", "__type")

    def pattern_denied(self, component_id: Column) -> Column:
        """Case-insensitive LIKE against every deny pattern, as one regular expression."""
        if not self.deny_patterns:
            return F.lit(False)
        regex = "(?isu)^(?:" + "|".join(like_to_regex(p) for p in self.deny_patterns) + r")\z"
        return F.coalesce(component_id.rlike(regex), F.lit(False))


def like_to_regex(pattern: str, escape: str = "\\") -> str:
    """Translate a SQL LIKE pattern ('%' any run, '_' one character) to a Java regex body."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == escape and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return "".join(out)
