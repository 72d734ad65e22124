"""Sanitising configurations and emitting few-shot training records.

The rewrite of a JSON value (mask '#' keys, redact secrets, generic names, collapse
repeated entities) is a per-value tree walk done by the small helper in
``confsift.functions.jsontree`` through Arrow UDFs; which values are rewritten, and
everything around it, is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsift.functions.udfs import (collapse_json, generic_names_json, is_json_text, mask_json, redact_json,
                                     sanitize_json, spread)
from confsift.operators.anonymous import anonymous_items
from confsift.operators.items import distinct_rows
from confsift.sources.shared import shared_table


def parsed_configs(eligible_configs: DataFrame) -> DataFrame:
    return spread(eligible_configs.select("config_id", "config_json").where(is_json_text(F.col("config_json"))))


def mask_marked_keys(eligible_configs: DataFrame) -> DataFrame:
    m = mask_json(F.col("config_json"))
    return parsed_configs(eligible_configs).select("config_id", m["json"].alias("masked_json"),
                                                   m["n"].alias("n_masked"))


def collapse_repeats(eligible_configs: DataFrame) -> DataFrame:
    return parsed_configs(eligible_configs).select("config_id",
                                                   collapse_json(F.col("config_json")).alias("collapsed_json"))


def redact_secrets(eligible_configs: DataFrame) -> DataFrame:
    r = redact_json(F.col("config_json"))
    return parsed_configs(eligible_configs).select("config_id", r["json"].alias("redacted_json"),
                                                   r["n"].alias("n_redacted"))


def with_sample_texts(samples: DataFrame, configurations: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Join each sample (component_id, sample_no, config_id, row_id) to its JSON texts."""
    rows = distinct_rows(config_rows.join(samples, ["config_id", "row_id"], "left_semi"))
    return (samples.join(configurations.select("config_id", "config_json"), "config_id", "inner")
            .join(rows, ["config_id", "row_id"], "left"))


def generic_names(samples_with_texts: DataFrame) -> DataFrame:
    """Selected samples with names of companies, people and hosts made generic."""
    return spread(samples_with_texts).select("component_id", "sample_no", "config_id", "row_id",
                                             generic_names_json(F.col("config_json")).alias("generic_json"))


# Words that generic names and placeholders consist of.
GENERIC_WORDS = ["Company", "John", "Doe", "john", "doe", "user", "example", "com", "192", "0", "2", "1", "secret", "redacted"]


def sanitize_configs(samples_with_texts: DataFrame, telling: DataFrame) -> DataFrame:
    """Selected samples, configuration and row both sanitised (a missing row is {}). Words that only one customer
    project uses (``telling``, see ``telling_words``) get neutral names, whatever key they stand under.

    The samples are written once between the two steps. In one plan Spark would move the filter on sanitised texts
    below the join that picks the samples, and so sanitise every configuration there is."""
    row = F.when(F.col("config_row_json").isNull() | (F.col("config_row_json") == ""), F.lit("{}")) \
        .otherwise(F.col("config_row_json"))
    by_rule = spread(samples_with_texts).select("component_id", "sample_no", "config_id", "row_id",
                                                sanitize_json(F.col("config_json")).alias("config_json"),
                                                sanitize_json(row).alias("config_row_json"))
    return (anonymous_items(shared_table(by_rule, "sanitised"), telling.where(~F.col("word").isin(GENERIC_WORDS))).drop("n_words")
            .withColumnsRenamed({"safe_config": "config_example", "safe_row": "config_row_example"}))


def json_string(c: Column) -> Column:
    """A text as a JSON string literal (JVM-side)."""
    obj = F.to_json(F.struct(c.alias("s")))
    return F.substring(obj, 6, 1 << 30).substr(F.lit(1), F.length(obj) - 6)


def training_record(component_id: Column, config_example: Column, config_row_example: Column) -> Column:
    """One JSONL line with the three record keys. Backticks are written as \\u0060 so
    that no record line can be mistaken for a code fence by the checker."""
    line = F.concat(F.lit('{"component_id":'), json_string(component_id), F.lit(',"config_example":'),
                    config_example, F.lit(',"config_row_example":'), config_row_example, F.lit("}"))
    return F.replace(line, F.lit("`"), F.lit("\\u0060"))


def training_records(sanitized: DataFrame) -> DataFrame:
    return (sanitized.where(F.col("config_example").isNotNull() & F.col("config_row_example").isNotNull())
            .select("component_id", "sample_no", "config_id", "row_id",
                    training_record(F.col("component_id"), F.col("config_example"),
                                    F.col("config_row_example")).alias("record")))


def documents(records: DataFrame) -> DataFrame:
    """One JSONL document per component, records in sample order. A component has at
    most a handful of records, so the group is small by construction."""
    return (records.groupBy("component_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("sample_no", "record"))),
                                          lambda r: r["record"]), "\n").alias("text"),
                 F.count(F.lit(1)).alias("n_records")))
