"""Exact duplicates by an extendible-hash index on shared files.

Every text is normalised (A-Z lower-cased, nothing else) and hashed to a 64-bit key. Rows
are grouped on the key and the text itself, so equality is decided by comparing bytes,
and different texts under one key become a chain. Copies fold together inside the map
tasks: however many rows a text has, each task sends it once.

The index holds one entry for each distinct text. Its directory starts with one bucket
for all keys and doubles: a bucket over ``capacity`` entries splits in two by the next bit
of the key, until all fit. Buckets are key ranges, and one task owns all chains of a
bucket. Documents are then looked up with narrow rows that hold no text.

Defined cases: a NULL text counts as empty, and empty texts are copies of each other. A row
loaded twice counts twice in ``group_size`` but gives one result row. NULL ids are kept
and lose against any other id. Columns other than the id and the text are not looked at.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

# Entries of one bucket; an entry takes about 100 bytes.
CAPACITY = 500_000

# Bits that the directory may look at beyond those that evenly spread keys would need.
SPARE_BITS = 4


def normalised(text: Column) -> Column:
    """NULL as empty and A-Z in lower case. Texts of ASCII alone take the faster function."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def directory(entries: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """The bucket of every key prefix in use (prefix, bucket), and the prefix's length in bits.

    ``bucket`` is '<bits>:<number>': the keys whose first bits have that value."""
    bits = max(0, math.ceil(math.log2(max(entries.count(), 1) / capacity))) + SPARE_BITS
    used = entries.groupBy(prefix(F.col("key"), bits).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    depths = used.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("number", F.expr(f"shiftright(prefix, {bits} - depth)"))
    held = depths.groupBy("depth", "number").agg(F.sum("n").alias("held"))
    fits = (F.col("held") <= capacity) | (F.col("depth") == bits)
    first = (depths.join(held, ["depth", "number"]).where(fits)
             .groupBy("prefix").agg(F.min(F.struct("depth", "number")).alias("b")))
    return first.select("prefix", F.concat_ws(":", "b.depth", "b.number").alias("bucket")), bits


def prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_key: Callable[[Column], Column] = F.xxhash64, capacity: int = CAPACITY) -> DataFrame:
    """The index of ``docs``: bucket, key, chain (1, 2, ... among the texts of one key),
    text_sha256, keep_id (the largest id), group_size."""
    text = normalised(F.col(text_col))
    entries = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
               .groupBy(hash_key(F.col("text")).cast("long").alias("key"), "text")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = shared_table(entries, "distinct-texts")
    buckets, bits = directory(entries, capacity)
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    owned = (entries.withColumn("prefix", prefix(F.col("key"), bits)).join(buckets, "prefix")
             .repartition("bucket").withColumn("chain", chain))
    return shared_table(owned.select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size"), "text-index")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hash_key: Callable[[Column], Column] = F.xxhash64, capacity: int = CAPACITY) -> DataFrame:
    """One row for each document: the id, keep_id, group_size, kept, text_sha256."""
    index = build_index(docs, id_col, text_col, hash_key, capacity)
    found = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    found = found.select("id", hash_key(F.col("text")).cast("long").alias("key"),
                         F.sha2("text", 256).alias("text_sha256"))
    # A text of its own needs no look-up, and most are.
    shared = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    out = found.join(shared, ["key", "text_sha256"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
    kept = F.col(id_col).eqNullSafe(F.col("keep_id"))
    return (out.distinct()
            .select(id_col, "keep_id", "group_size", kept.alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns as they were."""
    keep = (mark_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col(id_col).alias("__keep"), F.unhex("text_sha256").alias("__kept_text")))
    rows = docs.withColumn("__text", F.unhex(F.sha2(normalised(F.col(text_col)), 256)))
    same = F.col(id_col).eqNullSafe(F.col("__keep")) & (F.col("__text") == F.col("__kept_text"))
    return rows.join(keep, same, "left_semi").dropDuplicates(["__text"]).drop("__text")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each group stays."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))
