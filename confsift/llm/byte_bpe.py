"""Encode texts to the ids of a byte-level BPE vocabulary, and decode ids to bytes.

The vocabulary is a table of byte strings and their ranks. The tokenizers library works on
characters, so every byte gets a character of its own, and each way to join two entries into
a third becomes a merge, in the order of the third's rank. Decoding looks up the bytes of
each id and joins them before anything reads them as text: a character whose bytes were
split over several tokens comes back whole.

Defined cases: a NULL text counts as empty and has no ids; names of special tokens in a text
are ordinary text; NULL ids decode to no bytes; an id outside the vocabulary is an error.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confsift.llm.pieces import PieceEncoder, kept_in_worker, strings
from confsift.sources.tables import read_table


def byte_characters() -> list[str]:
    """The character of each byte: visible Latin-1 characters stand for themselves, the other
    bytes take the characters from U+0100 on, in order."""
    spare = itertools.count(256)
    return [chr(b) if chr(b).isprintable() and b != 32 else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Byte strings by rank, as in a file with a line '<base64> <rank>' for each."""

    def __init__(self, lines: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, lines.splitlines())}
        self.name = f"bpe-{hash(lines)}"

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="ascii") as f:
            return cls(f.read())

    def merges(self) -> list[tuple[bytes, bytes]]:
        """Every pair of entries that makes another, by the rank of what it makes."""
        out = []
        for token in sorted(self.ranks, key=self.ranks.get):
            cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
            pairs = [p for p in cuts if p[0] in self.ranks and p[1] in self.ranks]
            out += sorted(pairs, key=lambda p: (self.ranks[p[0]], self.ranks[p[1]]))
        return out

    def tokenizer(self) -> str:
        """The same vocabulary for the tokenizers library, as the text of a JSON file."""
        chars = byte_characters()
        spell = lambda token: "".join(map(chars.__getitem__, token))
        return json.dumps({
            "version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True},
            "model": {"type": "BPE", "vocab": {spell(t): r for t, r in self.ranks.items()},
                      "merges": [list(map(spell, p)) for p in self.merges()]}})


def encoder(tokenizer: str, offsets: bool) -> PieceEncoder:
    """The ids of each piece, or its offsets (start, end, start, end, ...), as the bytes of 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    library = Tokenizer.from_str(tokenizer)

    def encode(pieces: list[str]) -> list[bytes]:
        found = library.encode_batch(pieces, add_special_tokens=False)
        return [array("i", itertools.chain.from_iterable(e.offsets) if offsets else e.ids).tobytes() for e in found]

    return PieceEncoder(encode)


def lists(rows: list[bytes]) -> pa.ListArray:
    """One list of numbers for each row of their bytes."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of ``text`` as an array."""
    tokenizer, name = vocabulary.tokenizer(), f"{vocabulary.name}-ids"

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode_all = kept_in_worker(name, lambda: encoder(tokenizer, False))
        return lists([b"".join(found) for _, found in encode_all(strings(texts))])

    return ids(text)


def token_offsets(text: Column, vocabulary: Vocabulary) -> Column:
    """Where each token lies in ``text``: an array start, end, start, end, ... in code points. Tokens that
    share a split character all cover it."""
    tokenizer, name = vocabulary.tokenizer(), f"{vocabulary.name}-offsets"

    @F.arrow_udf("array<int>")
    def spans(texts: pa.Array) -> pa.Array:
        encode_all = kept_in_worker(name, lambda: encoder(tokenizer, True))
        rows = []
        for pieces, found in encode_all(strings(texts)):
            starts = np.cumsum([0, *map(len, pieces)])[:-1]
            moved = np.frombuffer(b"".join(found), np.int32) + np.repeat(starts, [len(f) // 4 for f in found])
            rows.append(moved.astype(np.int32).tobytes())
        return lists(rows)

    return spans(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that ``ids`` stand for. Cast them to string for the text."""
    by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    table = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.large_binary())

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        taken = table.take(rows.flatten())
        if taken.null_count:
            raise ValueError("an id is not in the vocabulary")
        # The bytes of all tokens lie side by side, so each row's text is a stretch of them.
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1) if len(taken) else np.zeros(1, np.int64)
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        stretches = np.ascontiguousarray(ends[np.cumsum(np.append(0, lengths))])
        whole = taken.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(stretches), whole]).cast(pa.binary())

    return joined(ids)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of what they decode to, to compare encodings by."""
    return encode_digests(read_table(spark, data_dir, "documents"), tokenizer_dir)


def encode_digests(docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row for each document: the columns ``keep``, n_tokens, ids_sha256 (of the decimal ids joined by
    blanks), decoded_sha256. ``tokenizer_dir`` is TOKENIZER_DIR by default."""
    vocabulary = Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = docs.select(*keep, encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select(*keep, F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
