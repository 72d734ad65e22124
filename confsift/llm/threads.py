"""Rebuild conversations from messages that quote each other.

People answer below quoted text: lines that begin with '>', once for each level. A message's own
text is what stands outside quotes. Its parent is found by what it quotes at the outermost level:
each quoted passage (lines up to an empty one) is normalised and hashed, and joined to the latest
earlier message that has the same passage as own text. The parent is the message from which most
characters are quoted. Following parents gives the first message of each conversation and a
message's place in it, and the result holds no quotes.

A common passage (a greeting, a signature) may stand in a third of all messages. Time is cut into
slices, the latest message with a passage is carried from slice to slice, and only rows of one
passage and one slice are put in order together.

Defined cases: a message that quotes nothing known starts a conversation; a NULL text is an empty
message; of equally much quoted messages the latest is the parent; a message loaded twice gives
one row; blank ids and times are not allowed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confsift.sources.shared import shared_table

QUOTE = re.compile(r"(?:>[ \t]?)+")
INTRODUCTION = re.compile(r"^\s*(?:On|Am|Le|El)\b.{0,200}:\s*$")

# Slices of time; more let a passage that is in most messages spread over more tasks.
SLICES = 200


def passages(lines: list[str]) -> Iterator[tuple[int, int]]:
    """The hash and length of each run of lines without an empty one, whatever its line breaks."""
    for part in re.split(r"\n[^\S\n]*\n", "\n".join(lines)):
        words = part.casefold().split()
        if words:
            text = " ".join(words)
            yield int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True), len(text)


def parse_message(text: str | None) -> tuple[str, list[int], list[tuple[int, int]]]:
    """The own text, the hashes of its passages, and hash and length of those quoted from the parent."""
    levels: dict[int, list[str]] = {}
    last = None
    for line in (text or "").splitlines():
        mark = QUOTE.match(line)
        level = mark[0].count(">") if mark else 0
        if last not in (None, level):
            levels.setdefault(level, []).append("")
        if level and last is not None and last < level and levels[last] and INTRODUCTION.match(levels[last][-1]):
            levels[last].pop()  # 'On Monday, X wrote:'
        levels.setdefault(level, []).append(line[mark.end():] if mark else line)
        last = level
    own = levels.pop(0, [])
    nearest = levels[min(levels)] if levels else []
    return "\n".join(own).strip(), [h for h, _ in passages(own)], list(passages(nearest))


PARSED = T.StructType([
    T.StructField("own", T.StringType()), T.StructField("passages", T.ArrayType(T.LongType())),
    T.StructField("quoted", T.ArrayType(T.StructType([T.StructField("passage", T.LongType()), T.StructField("chars", T.LongType())])))])


@F.arrow_udf(PARSED)
def parsed(texts: pa.Array) -> pa.Array:
    rows = [parse_message(t.as_py()) for t in texts]
    quoted = pa.array([[{"passage": h, "chars": n} for h, n in q] for _, _, q in rows],
                      pa.list_(pa.struct([("passage", pa.int64()), ("chars", pa.int64())])))
    return pa.StructArray.from_arrays(
        [pa.array([own for own, _, _ in rows], pa.string()), pa.array([p for _, p, _ in rows], pa.list_(pa.int64())), quoted],
        ["own", "passages", "quoted"])


def find_parents(messages: DataFrame) -> DataFrame:
    """``messages``: id, sent, parsed. Returns id, parent for each that quotes an earlier message."""
    cuts = messages.select(F.percentile_approx("sent", [i / SLICES for i in range(1, SLICES)], 10_000)).first()[0] or []
    slice_ = F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c <= F.col("sent"))) if cuts else F.lit(0)
    own = messages.select("sent", F.explode(F.array_distinct("parsed.passages")).alias("passage"),
                          F.struct("sent", "id").alias("holder"), F.lit(None).cast("long").alias("chars"), F.col("id").alias("reader"))
    quotes = messages.select("sent", F.explode("parsed.quoted").alias("q"), "id").select(
        "sent", "q.passage", F.lit(None).cast(own.schema["holder"].dataType).alias("holder"), "q.chars", F.col("id").alias("reader"))
    rows = shared_table(own.unionByName(quotes).withColumn("slice", slice_), "passages")
    before = Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("passage", "slice").agg(F.max("holder").alias("newest"))
               .select("passage", "slice", F.max("newest").over(before).alias("carried")))
    earlier = Window.partitionBy("passage", "slice").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max("holder").over(earlier)).where("chars is not null")
            .join(carried, ["passage", "slice"]).withColumn("source", F.coalesce("near", "carried")).where("source is not null")
            .groupBy("reader", "source").agg(F.sum("chars").alias("chars"))
            .groupBy(F.col("reader").alias("id")).agg(F.max(F.struct("chars", "source"))["source"]["id"].alias("parent")))


def follow_parents(parents: DataFrame) -> DataFrame:
    """id, conversation (its first message), depth for each message with a parent. Each round doubles
    the steps taken, so the rounds grow with the logarithm of the longest conversation, and only
    messages that have not reached their first one yet go on to the next."""
    known = parents.select(F.col("id").alias("up"), F.lit(False).alias("first"))
    reached = (parents.select("id", F.col("parent").alias("up"), F.lit(1).alias("depth")).join(known, "up", "left")
               .select("id", "up", "depth", F.coalesce("first", F.lit(True)).alias("first")))
    reached = shared_table(reached, "ancestors")
    placed, climbing = reached.where("first"), reached.where("not first")
    while climbing.limit(1).count():
        above = placed.unionByName(climbing).toDF("up", "next", "more", "first")
        reached = shared_table(climbing.drop("first").join(above, "up").select(
            "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "first"), "ancestors")
        placed, climbing = placed.unionByName(reached.where("first")), reached.where("not first")
    return placed.select("id", F.col("up").alias("conversation"), "depth")


def build_conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent",
                        text_col: str = "text") -> DataFrame:
    """Messages ordered by conversation and reply: the id, conversation_id, parent_id, depth (0 for the first
    message), sent and text without quotes. ``sent`` is a whole number that grows with time."""
    read = messages.select(F.col(id_col).alias("id"), F.col(sent_col).cast("long").alias("sent"), parsed(F.col(text_col)).alias("parsed"))
    read = shared_table(read.dropDuplicates(["id"]), "messages")
    parents = shared_table(find_parents(read), "parents")
    places = follow_parents(parents)
    return (read.join(parents, "id", "left").join(places, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("conversation", "id").alias("conversation_id"),
                    F.col("parent").alias("parent_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent",
                    F.col("parsed.own").alias("text"))
            .orderBy("conversation_id", "depth", "sent", id_col))
