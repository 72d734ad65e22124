"""A key for each different row of a table of documents, whose ids may be NULL or shared by different texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id and the text's hash. Never NULL; keys are in the order of the ids, with NULL last."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                    F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"))
