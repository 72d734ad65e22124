"""From raw documents to encoded training text in five stages.

Each stage works on all that the one before it kept, which is written as Parquet in between. Documents
of poor quality go, then copies, then near copies; the rest is mixed to the sources' weights in
training order, and encoded.

Texts that are NULL, empty or without words are of poor quality and go; rows without an id and rows that share one
are told apart by their texts; an empty table gives an empty result; texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.drop_poor(docs)


def exact_copies_dropped(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def near_copies_dropped(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix uses it."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of what they decode to.

    A table doesn't keep its rows' order when it is read, so each has its place in training order: the
    file of the mix that it was in (they are named in order) and its row there."""
    placed = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return byte_bpe.encode_digests(placed, keep=["file", "row", "doc_id"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact duplicates", exact_copies_dropped),
    ("near duplicates", near_copies_dropped),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = shared_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
