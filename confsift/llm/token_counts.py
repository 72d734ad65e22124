"""How many tokens each text has.

Only lengths leave the Python workers. A worker gets texts in Arrow batches, regroups them so
that each call to the tokenizer has about the same number of characters, and cuts texts at
safe boundaries (see ``pieces``).

Defined cases: NULL counts as empty, with 0 tokens; special tokens written out in a text are
recognised, as the tokenizer does by default; none is added, nothing is truncated.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confsift.llm.pieces import PieceEncoder, kept_in_worker, strings
from confsift.sources.tables import read_table

# The number of tokens a training sequence holds.
LIMIT = 512


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens by a byte-level BPE tokenizer, given as the text of its JSON file."""
    name = f"lengths-{hash(tokenizer)}"

    def load() -> PieceEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        library = Tokenizer.from_str(tokenizer)
        library.no_truncation()
        library.no_padding()
        return PieceEncoder(lambda pieces: list(map(len, library.encode_batch(pieces, add_special_tokens=False))))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = kept_in_worker(name, load)
        return pa.array([sum(found) for _, found in lengths(strings(texts))], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """One row for each document: the id, n_bytes (UTF-8), n_tokens, over_limit."""
    text = F.col(text_col)
    return (docs.select(F.col(id_col), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The size of every document in bytes and tokens. ``tokenizer_dir`` is TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return count_tokens(read_table(spark, data_dir, "documents"), f.read())
