"""Budgeted fetch payloads: a component's newest working items as one JSON array.

A fetch returns the longest prefix of the ranked items whose array, printed with a
2-space indent, stays within ``max_chars``. Printing one item alone as ``p``, the item
adds ``len(p) + 2 * newlines(p) + 4`` characters to the array and the array has
``2 + sum(costs)`` characters, so the cut is a running sum over the ranked items.

Every item costs at least 56 characters (``{"config_json": 0, "config_row_json": 0}``
laid out), so at most ``(max_chars - 2) // 56`` items can fit and only the first
``(max_chars - 2) // 56 + 1`` non-skipped items of a component can matter, including
the first one that overflows. The per-request window never holds more than that many rows
plus the skipped ones, so a component that owns a third of all items does not make any task
large.

Printing is the Python step. Before it, the characters of each item that survive any printing give
a lower bound of its cost, and only items that could still fit by these bounds are printed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confsift.functions import text as T
from confsift.functions.udfs import fetch_item_text, spread
from confsift.operators.fetch_series import MIN_ITEM_COST, positions_that_matter
from confsift.operators.items import ELIGIBLE_ITEMS_SQL, distinct_rows, eligible_item_rows, item_order, rank_items
from confsift.operators.ordinal import number_rows, top_within
from confsift.policy import Policy

DEFAULT_MAX_CHARS = 100_000

# Ranks of a component that meet its requests in one task.
SLICE = 1000


def ranked_items(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                 policy: Policy) -> DataFrame:
    """Eligible items with ``item_rank``: component_id, item_rank, config_id, row_id,
    job_start_at. Only the narrow keys go through the ranking shuffle."""
    return rank_items(eligible_item_rows(configurations, jobs, config_rows, policy))


def printed_item() -> Column:
    """An item (config_json, config_row_json, job_start_at) printed alone; NULL when a JSON text fails to parse."""
    return fetch_item_text("config_json", "config_row_json", "job_start_at")


def with_cost(items: DataFrame) -> DataFrame:
    """Add ``cost``, the characters that an item's ``item_text`` (see ``printed_item``) adds to a payload."""
    newlines = F.length(F.col("item_text")) - F.length(F.replace(F.col("item_text"), F.lit("\n"), F.lit("")))
    return items.withColumn("cost", (F.length("item_text") + 2 * newlines + 4).cast("int"))


def with_item_text(items: DataFrame, configurations: DataFrame, config_rows: DataFrame) -> DataFrame:
    """Join the JSON texts to a set of items and print each item alone (see ``with_cost``)."""
    cfg = configurations.select("config_id", "config_json")
    rows = distinct_rows(config_rows).select("config_id", "row_id", "config_row_json")
    joined = spread(items.join(cfg, "config_id", "inner")
                    .join(rows, ["config_id", "row_id"], "left"))
    return with_cost(joined.withColumn("item_text", printed_item())).drop("config_json", "config_row_json")


def least_chars(json_text: Column) -> Column:
    """How many characters a JSON text has at least when printed: white space and escapes may go. A NULL or
    empty text is printed as {}."""
    lasting = F.regexp_replace(json_text, r"\\u[0-9a-fA-F]{4}|\\/|\s", "")
    return F.greatest(F.coalesce(F.length(lasting), F.lit(0)), F.lit(1)).cast("long")


def within_reach(candidates: DataFrame, key: str, targets: DataFrame, skips: DataFrame | None, configurations: DataFrame,
                 config_rows: DataFrame, max_chars: int) -> DataFrame:
    """The ranked ``candidates`` that may be in a payload of some target, or be the first that doesn't fit. What a
    target skips leaves room for others."""
    config_chars = configurations.select("config_id", least_chars(F.col("config_json")).alias("config_chars"))
    row_chars = distinct_rows(config_rows).select("config_id", "row_id", least_chars(F.col("config_row_json")).alias("row_chars"))
    least = F.col("config_chars") + F.coalesce("row_chars", F.lit(1)) + (MIN_ITEM_COST - 2)
    sized = (candidates.join(config_chars, "config_id").join(row_chars, ["config_id", "row_id"], "left")
             .withColumn("least", least).drop("config_chars", "row_chars"))
    before = F.sum("least").over(Window.partitionBy("component_id").orderBy("item_rank").rowsBetween(Window.unboundedPreceding, -1))
    needed = F.coalesce(before, F.lit(0)) + 2
    if skips is None:
        return sized.withColumn("needed", needed).where(F.col("needed") <= max_chars).drop("needed", "least")
    room = (targets.select(key, "component_id").join(skips, key).join(sized.select("component_id", "config_id", "least"), ["component_id", "config_id"])
            .groupBy(key, "component_id").agg(F.sum("least").alias("room"))
            .groupBy("component_id").agg(F.max("room").alias("room")))
    return (sized.withColumn("needed", needed).join(room, "component_id", "left")
            .where(F.col("needed") - F.coalesce("room", F.lit(0)) <= max_chars).drop("needed", "least", "room"))


def item_costs(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
               policy: Policy) -> DataFrame:
    items = eligible_item_rows(configurations, jobs, config_rows, policy)
    return (with_item_text(items, configurations, config_rows)
            .select("config_id", "row_id", F.col("item_text").isNotNull().alias("parse_ok"),
                    "item_text", "cost"))


def valid_requests(fetch_requests: DataFrame) -> DataFrame:
    """Requests with a non-blank component id (matched later as typed)."""
    return fetch_requests.where(~T.is_blank(F.col("component_id")))


def request_skips(fetch_requests: DataFrame) -> DataFrame:
    """(request_id, config_id) pairs to leave out; NULL lists skip nothing."""
    return (fetch_requests
            .select("request_id", F.explode(F.coalesce("skip_config_ids", F.array().cast("array<string>")))
                    .alias("config_id"))
            .where(F.col("config_id").isNotNull())
            .distinct())


def requested_items(fetch_requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per request, every eligible item of the requested component that is not
    skipped, renumbered by ``position`` (no budget).

    The items of a configuration are neighbours in rank, so what a request leaves out are a few intervals of ranks.
    Between them lie the ranks that it keeps, and there a position is the rank less a constant. Items and requests
    meet by slices of ranks, so the tasks share a component that many requests ask for, and the result, which
    grows with the requests times the items of their components, is never shuffled."""
    reqs = valid_requests(fetch_requests).select("request_id", "component_id")
    ranked = ranked.select("component_id", "item_rank", "config_id", "row_id")
    skips = reqs.join(request_skips(fetch_requests), "request_id")
    spans = (ranked.join(skips.select("component_id", "config_id"), ["component_id", "config_id"], "left_semi")
             .groupBy("component_id", "config_id").agg(F.min("item_rank").alias("first"), F.count(F.lit(1)).alias("n")))
    skipped = skips.join(spans, ["component_id", "config_id"]).select("request_id", "component_id", "first", "n")
    # An empty interval before the first rank stands for the start.
    marks = skipped.unionByName(reqs.select("request_id", "component_id", F.lit(1).alias("first"), F.lit(0).cast("long").alias("n")))
    in_turn = Window.partitionBy("request_id", "component_id").orderBy("first", "n")
    sizes = ranked.groupBy("component_id").agg(F.max("item_rank").alias("size"))
    kept = (marks.withColumn("before", F.sum("n").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next", F.lead("first").over(in_turn)).join(sizes, "component_id")
            .select("request_id", "component_id", "before", (F.col("first") + F.col("n")).alias("from"),
                    F.coalesce(F.col("next") - 1, "size").alias("to")).where(F.col("from") <= F.col("to")))

    def slice_of(rank: str) -> Column:
        return F.floor(F.col(rank) / SLICE)

    # A fixed number of tasks: by the bytes of the items alone, few tasks would make the whole result.
    tasks = max(64, int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    items = ranked.withColumn("slice", slice_of("item_rank")).repartition(tasks, "component_id", "slice")
    kept = kept.withColumn("slice", F.explode(F.sequence(slice_of("from"), slice_of("to"))))
    return (items.join(kept, ["component_id", "slice"]).where(F.col("item_rank").between(F.col("from"), F.col("to")))
            .select("request_id", (F.col("item_rank") - F.col("before")).cast("int").alias("position"), "config_id", "row_id"))


def budget_payloads(targets: DataFrame, key: str, items: DataFrame, configurations: DataFrame,
                    config_rows: DataFrame, skips: DataFrame | None = None,
                    max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Payload per target row (``key``, ``component_id``) over unranked eligible items
    (component_id, config_id, row_id, job_start_at).

    Returns ``key``, status ('ok', 'invalid_json' or 'not_found'), n_items, payload,
    and ``kept_items``: the (position, config_id, row_id) of the items in the payload.
    """
    n = positions_that_matter(max_chars)
    # The narrow items feed the skip count, the reach and the candidates: keep one copy.
    items = items.select("component_id", "config_id", "row_id", "job_start_at").persist(StorageLevel.MEMORY_AND_DISK)
    tg = targets.select(key, "component_id")
    if skips is not None:
        skipped = (tg.join(skips, key, "inner")
                   .join(items.select("component_id", "config_id"), ["component_id", "config_id"], "inner")
                   .groupBy(key).agg(F.count(F.lit(1)).alias("n_skipped")))
        tg = tg.join(skipped, key, "left").withColumn(
            "limit", F.lit(n) + F.coalesce(F.col("n_skipped"), F.lit(0))).drop("n_skipped")
    else:
        tg = tg.withColumn("limit", F.lit(n).cast("long"))
    reach = tg.groupBy("component_id").agg(F.max("limit").alias("reach"))
    candidates = top_within(items.join(reach, "component_id", "inner"), ["component_id"], item_order(),
                            F.col("reach"), "item_rank", ["config_id", "row_id"]).drop("reach")
    near = within_reach(candidates, key, tg, skips, configurations, config_rows, max_chars)
    printed = with_item_text(near, configurations, config_rows)
    per_target = (tg.join(printed, "component_id", "inner")
                  .where(F.col("item_rank") <= F.col("limit")))
    if skips is not None:
        per_target = per_target.join(skips, [key, "config_id"], "left_anti")
    w_pos = Window.partitionBy(key).orderBy("item_rank")
    w_run = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bad = F.col("item_text").isNull()
    scored = (per_target
              .withColumn("position", F.row_number().over(w_pos))
              .where(F.col("position") <= F.lit(n))
              .withColumn("run", F.lit(2) + F.coalesce(F.sum("cost").over(w_run), F.lit(0)))
              .withColumn("bad_upto", F.sum(bad.cast("int")).over(w_run)))
    fits = (F.col("run") <= F.lit(max_chars)) & ~bad
    kept = fits & (F.col("bad_upto") == 0)
    indented = F.concat(F.lit("  "), F.replace(F.col("item_text"), F.lit("\n"), F.lit("\n  ")))
    agg = scored.groupBy(key).agg(
        F.min(F.when(bad, F.col("position"))).alias("first_bad"),
        F.min(F.when(~bad & ~fits, F.col("position"))).alias("first_over"),
        F.collect_list(F.when(kept, F.struct("position", indented.alias("text"), "config_id", "row_id")))
        .alias("parts"))
    parts = F.array_sort(F.col("parts"))
    invalid = F.col("first_bad").isNotNull() & (F.col("first_over").isNull()
                                                 | (F.col("first_bad") < F.col("first_over")))
    body = F.array_join(F.transform(parts, lambda p: p["text"]), ",\n")
    payload = F.when(F.size(parts) == 0, F.lit("[]")).otherwise(F.concat(F.lit("[\n"), body, F.lit("\n]")))
    kept_items = F.transform(parts, lambda p: F.struct(p["position"].alias("position"),
                                                       p["config_id"].alias("config_id"),
                                                       p["row_id"].alias("row_id")))
    result = agg.select(
        key,
        F.when(invalid, F.lit("invalid_json")).otherwise(F.lit("ok")).alias("status"),
        F.when(invalid, F.lit(None)).otherwise(F.size(parts)).cast("int").alias("n_items"),
        F.when(invalid, F.lit(None)).otherwise(payload).alias("payload"),
        F.when(invalid, F.lit(None)).otherwise(kept_items).alias("kept_items"))
    # Targets without any item were never fetched: 'not_found'.
    return (targets.select(key).join(result, key, "left")
            .select(key, F.coalesce("status", F.lit("not_found")).alias("status"), "n_items", "payload",
                    "kept_items"))


def fetch_payloads(fetch_requests: DataFrame, items: DataFrame, configurations: DataFrame,
                   config_rows: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """One payload per request; blank or NULL component ids are 'bad_request'."""
    good = valid_requests(fetch_requests).select("request_id", "component_id")
    res = budget_payloads(good, "request_id", items, configurations, config_rows,
                          skips=request_skips(fetch_requests), max_chars=max_chars).drop("kept_items")
    bad = (fetch_requests.where(T.is_blank(F.col("component_id")))
           .select("request_id", F.lit("bad_request").alias("status"), F.lit(None).cast("int").alias("n_items"),
                   F.lit(None).cast("string").alias("payload")))
    return res.unionByName(bad)


def fetch_all_payloads(component_ids: DataFrame, items: DataFrame, configurations: DataFrame,
                       config_rows: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """One payload per distinct component id, with no skip list."""
    targets = component_ids.select("component_id").distinct().withColumn("target", F.col("component_id"))
    res = budget_payloads(targets, "target", items, configurations, config_rows, max_chars=max_chars)
    return res.select(F.col("target").alias("component_id"), "status", "n_items", "payload")


def payload_budget_report(items: DataFrame, configurations: DataFrame, config_rows: DataFrame,
                          max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Per component with eligible items: how many exist and how many fit. Items without a component id
    are one group, which no fetch can request, like blank ids."""
    counts = (items.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_items"))
              .withColumn("target", F.col("component_id")))
    res = (budget_payloads(counts.where(~T.is_blank(F.col("component_id"))), "target", items,
                           configurations, config_rows, max_chars=max_chars)
           .select("target", "status", F.col("n_items").alias("n_kept"),
                   F.length("payload").cast("long").alias("payload_chars")))
    return (counts.join(res, "target", "left")
            .select("component_id", "n_items", F.coalesce("status", F.lit("bad_request")).alias("status"), "n_kept", "payload_chars"))


def payload_overflow_components(items: DataFrame, configurations: DataFrame, config_rows: DataFrame,
                                max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Components whose newest eligible item alone does not fit the budget, so their
    fetch returns an empty array and they can never get examples: the item and how
    many characters the one-item array would have."""
    first = top_within(items, ["component_id"], item_order(), 1, "item_rank", ["config_id", "row_id"])
    printed = with_item_text(first.where(F.col("component_id").isNotNull()), configurations, config_rows)
    return (printed.where(F.col("cost").isNotNull() & (F.col("cost") + 2 > F.lit(max_chars)))
            .select("component_id", "config_id", "row_id", (F.col("cost") + 2).cast("long").alias("array_chars")))


# Requested items before the budget as one SQL statement (DuckDB dialect), for tests.
REQUESTED_ITEMS_SQL_TEMPLATE = """
WITH e AS ({eligible}),
r AS (SELECT request_id, component_id, coalesce(skip_config_ids, []) AS skips FROM fetch_requests
      WHERE component_id IS NOT NULL
        AND NOT regexp_matches(component_id, '^[\\t\\n\\x{{0b}}\\x{{0c}}\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]*$'))
SELECT r.request_id,
       CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY e.item_rank) AS INTEGER) AS position,
       e.config_id, e.row_id
FROM r JOIN e ON e.component_id = r.component_id
WHERE NOT coalesce(list_contains(r.skips, e.config_id), false)
"""

REQUESTED_ITEMS_SQL = REQUESTED_ITEMS_SQL_TEMPLATE.format(eligible=ELIGIBLE_ITEMS_SQL)
