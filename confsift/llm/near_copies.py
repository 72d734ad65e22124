"""Near duplicates by a chosen-path join on minwise tokens.

A text is the set of its word shingles. Of each set, ``WIDTH`` minwise tokens are kept: two sets agree in
such a token with a probability equal to their similarity (the size of the intersection divided by
that of the union).

Several independent trees branch the sets. A node picks a few of the tokens, 1 / threshold on average, and sends
each set to one child for each picked token, named by the token's value. Similar sets keep meeting, others
part soon. Nodes of at most ``NODE`` sets are compared exhaustively by all their tokens, larger ones branch
again. A node that stays large to the last level consists of sets that are much alike. Such nodes that share
members form a crowd, which counts as alike without a comparison.

Sets that are connected so generously form clusters. Only they are confirmed on full sets: a cluster of moderate
size in one piece, a larger one in its nodes from all trees and its crowds. What is left are links that
hold exactly, and their connected components.

A crowd is confirmed in two steps that together miss no link between its groups. It is first dealt into parts, with
some members in all of them, which nearly always links most of it. Links within that largest group change nothing any
more, so then only the members outside it are compared with the whole crowd, in tiles. Tasks stay small however
large a crowd is. Their number grows with the crowd times the members outside its largest group.

Equal sets are one node from the start, and no step emits more than one link for each member of a group,
so thousands of copies cost no more than their number.

Defined cases: a text without words, empty or NULL has an empty set and is linked with nothing; one with
fewer words than a shingle has is a set of one; a NULL id loses against any other; a row loaded twice
gives two equal rows; columns other than the id and the text are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.llm.merging import lowest_linked
from confsift.llm.row_keys import row_key
from confsift.operators.components import connected_components
from confsift.sources.shared import shared_table
from confsift.sources.tables import read_table

SHINGLE = 5       # words
THRESHOLD = 85    # percent of the union that the intersection must have
WIDTH = 64        # minwise tokens of a set
TREES = 10
LEVELS = 8
NODE = 256        # sets compared exhaustively
GUESTS = 16       # members of a crowd that all its parts share, on average

# Of 64 tokens, two sets at the threshold agree in 54 on average, and in fewer than this once in 50,000 cases.
AGREE = 42

# Sets and shingles of a cluster that one task confirms in one piece.
CLUSTER = 1_000
CLUSTER_SHINGLES = 4_000_000

MULTIPLIERS = np.random.default_rng(42).integers(1 << 62, 1 << 63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words_each: int = SHINGLE) -> np.ndarray:
    """The set of shingles as sorted 64-bit hashes. Words are split at blank, tab and line breaks, and
    A-Z is lower-cased, which are what ``bytes.split`` and ``bytes.lower`` do."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], np.uint64)
    joined = b" ".join(words)
    starts = [0, *np.cumsum([len(w) + 1 for w in words]).tolist()]
    ends = starts[words_each:] or [len(joined) + 1]
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b - 1]) for a, b in zip(starts, ends)), np.uint64))


def minwise(hashes: np.ndarray) -> bytes:
    """For each multiplier the lowest product, of which the upper 32 bits are kept."""
    low = np.full(WIDTH, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 4096):
        np.minimum(low, (hashes[i:i + 4096, None] * MULTIPLIERS).min(0), out=low)
    return (low >> np.uint64(32)).astype("<u4").tobytes()


SKETCH = T.StructType([T.StructField("n", T.LongType()), T.StructField("set", T.BinaryType()), T.StructField("tokens", T.BinaryType())])


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """The size of the set, a digest that only equal sets share, and the minwise tokens, 4 bytes each."""
    rows = []
    for text in texts:
        found = shingles(text.as_py())
        rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), minwise(found)))
    n, sets, tokens = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(sets, pa.binary()), pa.array(tokens, pa.binary())], SKETCH.names)


def branch(nodes: DataFrame) -> DataFrame:
    """``nodes``: node, set, tokens. Returns a row (node, set) for each child that a set goes to."""
    def child(nth: int) -> Column:
        picked = F.pmod(F.xxhash64("node", F.lit(nth)), F.lit(WIDTH)).cast("int")
        return F.xxhash64("node", picked, F.substring(F.col("tokens"), 4 * picked + 1, F.lit(4)))

    # One token always, a second one as often as needed for 1 / threshold on average.
    more = F.pmod(F.xxhash64("node", F.lit("more")), F.lit(THRESHOLD)) < 100 - THRESHOLD
    children = F.array_compact(F.array(child(0), F.when(more, child(1))))
    return nodes.select(F.explode(F.array_distinct(children)).alias("node"), "set")


def links_of(members: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each member that connect the same ones as the links a-b between positions."""
    low = lowest_linked(len(members), a, b)
    moved = np.flatnonzero(low != np.arange(len(members)))
    return members[moved], members[low[moved]]


def compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node (its members as digest and lowest byte of each token), links between alike sets."""
    for batch in batches:
        left, right = [], []
        for members in batch["members"]:
            sets = np.array(members.values.field("set").to_pylist(), object)
            x = np.frombuffer(b"".join(members.values.field("tokens").to_pylist()), np.uint8).reshape(len(sets), -1, 4)[:, :, 0]
            found = [np.zeros((0, 2), np.int64)]
            for i in range(0, len(x), 64):
                near = (x[i:i + 64, None] == x[None]).sum(2, dtype=np.uint8) >= AGREE
                found.append(np.argwhere(near) + [i, 0])
            a, b = np.concatenate(found).T
            for side, those in zip((left, right), links_of(sets, a, b)):
                side.extend(those)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])


def grow_trees(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``sets``: set, tokens. Returns links (a, b) between sets that are alike by their tokens, the nodes (node, set)
    in which sets were compared, and links that connect the members of each node that stayed large."""
    roots = sets.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TREES - 1).cast("long"))).alias("node"), "set", "tokens")
    rows, compared = shared_table(branch(roots), "nodes"), []
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = shared_table(rows.join(sizes, "node"), "node-members")
        large = sized.where(F.col("size") > NODE)
        compared.append(sized.where(F.col("size") <= NODE).select("node", "set"))
        if not large.limit(1).count():
            break
        if level < LEVELS:
            rows = shared_table(branch(large.join(sets, "set")), "nodes")
    nodes = compared[0]
    for more in compared[1:]:
        nodes = nodes.unionByName(more)
    members = (nodes.join(sets, "set").groupBy("node").agg(F.collect_list(F.struct("set", "tokens")).alias("members")))
    together = large.join(large.groupBy("node").agg(F.min("set").alias("a")), "node").select("a", F.col("set").alias("b"))
    return members.select("members").mapInArrow(compare_nodes, "a binary, b binary"), nodes, together


def confirm(group: pa.Table) -> pa.Table:
    """Links between the texts of a group (set, text) whose full sets are similar enough."""
    sets = np.array(group["set"].to_pylist(), object)
    found = [shingles(t) for t in group["text"].to_pylist()]
    sizes = np.array([len(s) for s in found], np.int64)
    owner = np.repeat(np.arange(len(found)), sizes)
    _, token, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    # Tokens of several sets are numbered anew and counted in blocks, each as a matrix of sets and tokens.
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], number[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(found),) * 2)
    for start in range(0, int(shared.sum()), 4096):
        these = slice(*np.searchsorted(token, [start, start + 4096]))
        holds = np.zeros((len(found), 4096), np.float32)
        holds[owner[these], token[these] - start] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None] - common
    a, b = np.nonzero(100 * common >= THRESHOLD * union)
    left, right = links_of(sets, a, b)
    return pa.table({"a": pa.array(left.tolist(), pa.binary()), "b": pa.array(right.tolist(), pa.binary())})


def parts_of(members: DataFrame, name: str) -> DataFrame:
    """For each crowd, how many parts (``name``) its ``members`` need so that two parts fit a task."""
    return members.groupBy("crowd").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) * 2 / CLUSTER), F.ceil(F.sum("n") * 2 / CLUSTER_SHINGLES)).alias(name), F.count(F.lit(1)).alias(f"{name}_size"))


def part(parts: str) -> Column:
    return F.pmod(F.xxhash64("set"), F.col(parts))


def every(parts: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)


def dealt(crowds: DataFrame) -> DataFrame:
    """``crowds``: crowd, set, n, row. Pieces (piece, set, row) with each member in one and some members in all."""
    guest = F.pmod(F.xxhash64("set", F.lit("guest")), F.col("parts_size")) < GUESTS
    places = F.when(guest, every("parts")).otherwise(F.array(part("parts")))
    return (crowds.join(parts_of(crowds, "parts"), "crowd").select("crowd", "set", "row", F.explode(places).alias("place"))
            .select(F.xxhash64("crowd", "place").alias("piece"), "set", "row"))


def tiles(crowds: DataFrame, links: DataFrame) -> DataFrame:
    """Pieces in which each member that ``links`` leave outside its crowd's largest group meets all of the crowd."""
    groups = connected_components(links).toDF("set", "group")
    grouped = shared_table(crowds.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")), "crowd-groups")
    largest = (grouped.groupBy("crowd", "group").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("crowd").agg(F.max(F.struct("size", "group"))["group"].alias("largest")))
    outside = grouped.join(largest, "crowd").where("group <> largest").select("crowd", "set", "n", "row")
    counts = parts_of(outside, "outer").join(parts_of(crowds, "parts"), "crowd")
    sides = [(outside, part("outer"), every("parts")), (crowds, every("outer"), part("parts"))]
    left, right = (members.join(counts, "crowd").select("crowd", "set", "row", i.alias("i"), j.alias("j")) for members, i, j in sides)
    placed = left.withColumn("j", F.explode("j")).unionByName(right.withColumn("i", F.explode("i")))
    return placed.select(F.xxhash64("crowd", "i", "j").alias("piece"), "set", "row")


def confirmed_links(docs: DataFrame, text_col: str, sets: DataFrame, nodes: DataFrame, alike: DataFrame, together: DataFrame) -> DataFrame:
    """``sets``: set, n, row (the key of one document with that set). Links that hold on full sets."""
    texts = docs.select(row_key("id", text_col).alias("row"), F.col(text_col).alias("text"))

    def confirmed(pieces: DataFrame) -> DataFrame:
        grouped = texts.join(pieces, "row").dropDuplicates(["set", "piece"]).select("piece", "set", "text").groupBy("piece")
        return grouped.applyInArrow(confirm, "a binary, b binary")

    clusters = connected_components(alike.unionByName(together)).join(sets.withColumnRenamed("set", "node"), "node")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
    whole = (F.col("sets") <= CLUSTER) & (F.col("shingles") <= CLUSTER_SHINGLES)
    clusters = shared_table(clusters.join(sizes, "component").select(
        F.col("node").alias("set"), "n", "row", F.when(whole, F.xxhash64("component")).alias("piece")), "clusters")
    large = clusters.where("piece is null").drop("piece")
    pieces = clusters.where("piece is not null").select("piece", "set", "row").unionByName(
        large.join(nodes, "set").select(F.col("node").alias("piece"), "set", "row"))
    if not large.join(together, F.col("set") == F.col("b")).limit(1).count():
        return confirmed(pieces)
    crowds = shared_table(large.join(connected_components(together).toDF("set", "crowd"), "set"), "crowds")
    links = shared_table(confirmed(pieces.unionByName(dealt(crowds))), "confirmed")
    return links.unionByName(confirmed(tiles(crowds, links)))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: the id, n_shingles and component_id, the smallest id that links lead to."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = docs.select("id", row_key("id", "text").alias("row"), sketch("text").alias("s")).select("id", "row", "s.*")
    read = shared_table(read, "sketches")
    sets = shared_table(read.where("n > 0").groupBy("set").agg(
        F.min("row").alias("row"), F.first("n").alias("n"), F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies")), "sets")
    alike, nodes, together = grow_trees(sets.select("set", "tokens"))
    links = connected_components(confirmed_links(docs, "text", sets.select("set", "n", "row"), nodes, alike, together))
    linked = links.toDF("set", "component").join(sets.select("set", "row"), "set")
    least = linked.groupBy("component").agg(F.min("row").alias("first"))
    # Sets without copies or links are groups of their own and need no look-up.
    named = (sets.where("copies > 1").select("set", "row").join(linked.join(least, "component").select("set", "first"), "set", "full")
             .select("set", F.coalesce("first", "row")["id"].alias("component_id"), F.lit(True).alias("found")))
    return read.join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("found"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents nearly repeat others, and which one of each group stays."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
