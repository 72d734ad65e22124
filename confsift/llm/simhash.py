"""Near duplicates by SimHash, compared exactly tile by tile.

A text's fingerprint has 64 bits: a bit is set if more than half of the hashes of its word
shingles have it set. Fingerprints that differ in at most ``radius`` bits are linked, and
linked ones form groups.

Finding the links: the 64 bits are cut into parts, and the population counts of the parts
name a cell. Two fingerprints within the radius lie in cells whose counts differ by no more
than the radius in total, so only such cells are compared; all other tile pairs are skipped
without loss. A cell is cut into tiles of bounded size, and NumPy compares a pair of tiles by
exclusive-or and bit counts. A pair of tiles returns which of its members hang together (at
most one row for each member), not every link, so a dense group stays small.

Only distinct fingerprints are compared; copies of one text cost nothing.

Defined cases: a NULL, empty or blank text has fingerprint zero and is linked like any other;
a text shorter than a shingle is hashed as a whole; a row loaded twice gives two equal rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.llm.row_keys import row_key
from confsift.operators.components import connected_components
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

WIDTH = 3     # words in a shingle
RADIUS = 2    # bits by which linked fingerprints may differ
SEED = 42
TILE = 1024   # fingerprints in a tile, on average


def simhash(text: str | None, width: int = WIDTH) -> int:
    """The fingerprint as a signed 64-bit number. Words are split at blank, tab and line
    breaks, and A-Z is lower-cased, which are what ``bytes.split`` and ``bytes.lower`` do."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends.tolist()]
    joined = b" ".join(words)
    spans = zip(starts, starts[width:] if len(words) >= width else [len(joined) + 1])
    total, n = np.zeros(64, np.int64), 0
    while part := list(itertools.islice(spans, 50_000)):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in part], "<u8")
        total += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


@F.arrow_udf(T.LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    return pa.array([simhash(t.as_py()) for t in text], pa.int64())


def parts_for(n: int) -> int:
    """Into how many parts to cut the bits: more fingerprints need finer cells."""
    return 4 if n < 1 << 24 else 8 if n < 1 << 31 else 16


def steps(parts: int, radius: int) -> list[list[int]]:
    """The differences between cells to compare; of each two opposite ones only one."""
    out = [[0] * parts]
    near = set(map(tuple, out))
    for _ in range(radius):
        near |= {(*v[:i], v[i] + d, *v[i + 1:]) for v in near for i in range(parts) for d in (-1, 1)}
    return out + [list(v) for v in sorted(near) if v > (0,) * parts]


def join_tiles(radius: int):
    """For each pair of tiles, the members that hang together: node and one that stands for all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, into = [], []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
                if not len(i):
                    continue
                both, at = np.unique(np.concatenate([x[i], y[j]]), return_inverse=True)
                a, b = at[:len(i)], at[len(i):]
                low = np.arange(len(both))
                while True:
                    least = np.minimum(low[a], low[b])
                    new = low.copy()
                    np.minimum.at(new, a, least)
                    np.minimum.at(new, b, least)
                    new = new[new]
                    if (new == low).all():
                        break
                    low = new
                moved = low != np.arange(len(both))
                nodes.append(both[moved])
                into.append(both[low[moved]])
            none = np.array([], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([none, *nodes])), pa.array(np.concatenate([none, *into]))], ["a", "b"])
    return run


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``prints``: distinct fingerprints (fp). Returns a, b: links that connect exactly the
    fingerprints that chains of differences up to ``radius`` bits connect."""
    parts = parts_for(prints.count())
    bits = 64 // parts
    mask = F.lit((1 << bits) - 1)
    cell = F.array(*[F.bit_count(F.shiftrightunsigned("fp", i * bits).bitwiseAND(mask)) for i in range(parts)])
    prints = prints.select("fp", cell.alias("cell"))
    cells = prints.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    cells = shared_table(cells, "cells")
    tiles = shared_table(
        prints.join(cells, "cell").groupBy("cell", F.expr("pmod(xxhash64(fp), tiles)").alias("tile"))
        .agg(F.collect_list("fp").alias("left")), "tiles")
    # Each tile meets every tile of its own and of the near cells, once.
    guests = (tiles.select("tile", F.col("left").alias("right"), "cell",
                           F.explode(F.lit(steps(parts, radius))).alias("step"))
              .withColumn("host", F.zip_with("cell", "step", lambda c, s: c + s))
              .join(cells.toDF("host", "tiles"), "host")
              .select("host", "right", F.explode(F.expr(
                  "sequence(0L, if(host = cell, tile, tiles - 1L))")).alias("tile")))
    pairs = tiles.join(guests.withColumnRenamed("host", "cell"), ["cell", "tile"]).select("left", "right")
    return pairs.mapInArrow(join_tiles(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          radius: int = RADIUS) -> DataFrame:
    """One row for each document: the id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id in its group."""
    found = shared_table(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fp")), "fingerprints")
    prints = shared_table(found.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.select("fp"), radius))
    members = groups.join(prints.withColumnRenamed("fp", "node"), "node")
    least = members.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = members.join(least, "component").select(F.col("node").alias("fp"), "group_first")
    named = prints.join(linked, "fp", "left").select("fp", F.coalesce("group_first", "first").alias("component_id"))
    return found.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group, all columns as they were. A group without ids keeps a row too."""
    rows = docs.withColumn("__row", row_key(id_col, text_col))
    keep = (near_duplicate_groups(rows, "__row", text_col).where(F.col("__row") == F.col("component_id"))
            .select(F.col("__row").alias("__keep")))
    return rows.join(keep, F.col("__row") == F.col("__keep"), "left_semi").drop("__row")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
