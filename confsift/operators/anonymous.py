"""Configurations fit to show outside: nothing in them leads to the one customer who has it.

Rules for key names can't know every key that a customer's name stands under. Rarity can: a word that only one
project uses, anywhere in its configurations, could reveal that project, whatever its key; words of
several projects are common technical terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.functions.telling import string_words, with_neutral_words, word_owners
from confsift.functions.udfs import spread
from confsift.operators.selection import parsed_items
from confsift.sources.shared import shared_table


def telling_words(configurations: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Words (word) in the string values of exactly one project's configurations and rows.

    Only the lowest and the highest project of a word are kept, so common words are folded in the map tasks, and copies of
    rows change nothing. The words are written once, as configurations and rows both look them up."""
    owned = configurations.where("project_id is not null")
    texts = owned.select("project_id", F.col("config_json").alias("text")).unionByName(
        config_rows.join(owned.select("config_id", "project_id"), "config_id").select("project_id", F.col("config_row_json").alias("text")))
    owners = spread(texts.where("text is not null")).mapInArrow(word_owners, "word string, first string, last string")
    return shared_table(owners.groupBy("word").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                        .where("first = last").select("word"), "telling-words")


def anonymous_items(items: DataFrame, telling: DataFrame) -> DataFrame:
    """``items``: config_id, row_id, config_json, config_row_json and any others; those whose texts don't parse are left out.

    Returns them with safe_config, safe_row (NULL without a row) and n_words, the words that got a neutral name, in place of
    the texts. Secrets are masked first. Equal words of an item stay equal.

    The items are written once, with a number each. Words find their way back by that number, so whole items move once, and
    neither a configuration with many rows nor the many items without a row bring their texts to one task."""
    others = [c for c in items.columns if c not in ("config_json", "config_row_json")]
    items = shared_table(parsed_items(items).withColumn("__item", F.monotonically_increasing_id()), "parsed-items")

    def found(id_col: str, text_col: str) -> DataFrame:
        """The telling words in this text of each item. A text that several items share is searched once."""
        texts = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col).dropDuplicates([id_col])
        words = texts.select(id_col, F.explode(string_words(text_col)).alias("word")).join(telling, "word", "left_semi")
        return items.select("__item", id_col).join(words, id_col).select("__item", "word")

    words = (found("config_id", "config_json").unionByName(found("row_id", "config_row_json"))
             .groupBy("__item").agg(F.collect_set("word").alias("words")))
    none = F.array().cast("array<string>")
    safe = items.join(words, "__item", "left").select(
        *others, with_neutral_words("config_json", "config_row_json", F.coalesce("words", none)).alias("safe"))
    return safe.select(*others, F.col("safe.config").alias("safe_config"), F.col("safe.row").alias("safe_row"),
                       F.col("safe.n_words").alias("n_words"))
