"""The samples of a build: up to ten per component, topped up by further fetches.

A component's first payload may hold mostly copies and test configurations. As long as a
component has too few samples, the next payload is fetched without the configurations that
earlier ones returned, and its samples follow those already picked.

As every candidate is picked until a component has enough, no fetch depends on what was picked
before: ``fetch_series`` tells at once which items each fetch returns, the first copy of a content counts, and
the first candidates in the order of the fetches are the samples. A component with a million copies takes
no more steps than others.

Each configuration is parsed once: what a fetch and the selection need of an item (its cost, its
fingerprint, its shape) is a narrow row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from confsift.functions import text as T
from confsift.operators import payload, selection
from confsift.operators.attempts import choose_attempts
from confsift.operators.fetch_series import fetch_series
from confsift.operators.ordinal import top_within
from confsift.operators.validate import distinct_documents, validate_documents
from confsift.policy import Policy
from confsift.sources.shared import shared_table


def fetchable_items(targets: DataFrame, configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                    policy: Policy) -> DataFrame:
    """Eligible items of the target components without their texts: cost (NULL when a text does
    not parse), profile and shape hash."""
    texts = selection.items_with_texts(configurations, jobs, config_rows, policy)
    read = payload.with_cost(selection.with_profile(texts.join(targets, "component_id", "left_semi"), item_text=payload.printed_item()))
    return read.select("component_id", "config_id", "row_id", "job_start_at", "config_name", "cost", "shape_hash",
                       F.col("profile").dropFields("paths").alias("profile"))


def pick(items: DataFrame, held: DataFrame, n: int) -> DataFrame:
    """The first ``n`` samples of each component, numbered by fetch and within it in diverse order.
    ``held`` tells each item's fetch and position."""
    place = held.select(F.col("config_id").alias("__config"), F.col("row_id").alias("__row"), "fetch_no", "position")
    useful = selection.drop_purposeless(selection.drop_test_configs(items)).select(
        "component_id", "config_id", "row_id", "shape_hash", F.col("profile.fingerprint").alias("fingerprint"))
    placed = useful.join(place, (F.col("config_id") == F.col("__config")) & F.col("row_id").eqNullSafe(F.col("__row")))
    in_turn = [F.col("fetch_no").asc(), F.col("position").asc()]
    cands = top_within(placed.drop("__config", "__row"), ["component_id", "fingerprint"], in_turn, 1, "copy", ["config_id", "row_id"])
    # A fetch holds a bounded number of items, so these windows stay small.
    fetch, shape = Window.partitionBy("component_id", "fetch_no"), Window.partitionBy("component_id", "fetch_no", "shape_hash")
    cands = (cands.withColumn("support", F.size(F.collect_set("config_id").over(shape)))
             .withColumn("r", F.row_number().over(shape.orderBy("position")))
             .withColumn("turn", F.row_number().over(fetch.orderBy("r", F.desc("support"), "position"))))
    return (top_within(cands, ["component_id"], [F.col("fetch_no").asc(), F.col("turn").asc()], n, "sample_no", ["config_id", "row_id"])
            .select("component_id", "sample_no", "config_id", "row_id", "fetch_no"))


def build_samples(targets: DataFrame, configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                  policy: Policy, n: int = selection.DEFAULT_SAMPLES,
                  max_chars: int = payload.DEFAULT_MAX_CHARS) -> tuple[DataFrame, DataFrame]:
    """The samples (component_id, sample_no, config_id, row_id, fetch_no) of the components in
    ``targets``, and the fetches behind them (component_id, fetch_no, status, n_items, is_last). Blank
    ids can't be fetched."""
    wanted = targets.where(~T.is_blank(F.col("component_id"))).select("component_id").distinct()
    items = shared_table(fetchable_items(wanted, configurations, jobs, config_rows, policy), "fetchable")
    fetches, held = fetch_series(items, max_chars)
    samples = shared_table(pick(items, held, n), "samples")
    enough = samples.where(F.col("sample_no") == n).select("component_id", F.col("fetch_no").alias("enough"))
    needed = fetches.join(enough, "component_id", "left").where("enough is null or fetch_no <= enough").drop("enough")
    return samples, needed


def fetch_counts(targets: DataFrame, samples: DataFrame, fetches: DataFrame, n: int = selection.DEFAULT_SAMPLES) -> DataFrame:
    """How many fetches each component took, and why they ended: enough samples ('complete'), no items
    left ('exhausted'), an item beyond the budget ('too_large'), or a fetch that fails."""
    made = fetches.groupBy("component_id").agg(
        F.count_if(F.col("n_items") > 0).cast("int").alias("n_fetches"), F.sum("n_items").alias("n_items"),
        F.max_by(F.struct("status", "n_items"), "fetch_no").alias("last"))
    picked = samples.groupBy("component_id").agg(F.count(F.lit(1)).cast("int").alias("n_samples"))
    outcome = (F.when(F.col("n_samples") == n, "complete").when(T.is_blank(F.col("component_id")), "bad_request")
               .when(F.col("last.status") != "ok", F.col("last.status")).when(F.col("last.n_items") == 0, "too_large").otherwise("exhausted"))
    count = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return (targets.select("component_id").distinct().join(made, "component_id", "left").join(picked, "component_id", "left")
            .select("component_id", count("n_fetches", "int"), count("n_items", "long"), count("n_samples", "int"), outcome.alias("outcome")))


def stale_pending_components(pending: DataFrame, samples: DataFrame, fetches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Pending components that a build does not finish, and why: their fetch fails, they have no
    samples, or no run has a valid document; then the newest chosen document tells what is wrong."""
    generated = distinct_documents(attempts).select("doc_id", "generated_at")
    newest = (choose_attempts(attempts).join(generated, "doc_id").groupBy("component_id")
              .agg(F.max("is_valid").alias("done"), F.max(F.struct("generated_at", "doc_id"))["doc_id"].alias("doc_id"))
              .where("not done").drop("done"))
    faults = newest.join(validate_documents(attempts).select("doc_id", "status", "line_no"), "doc_id")
    first = fetches.where("fetch_no = 1").select("component_id", (F.col("status") == "ok").alias("fetched"))
    sampled = samples.select("component_id").distinct().withColumn("sampled", F.lit(True))
    early = (F.when(~F.coalesce("fetched", F.lit(False)), "fetch_failed").when(F.col("sampled").isNull(), "no_samples"))
    return (pending.select("component_id").join(first, "component_id", "left").join(sampled, "component_id", "left")
            .join(faults, "component_id", "left").withColumn("early", early)
            .select("component_id", F.coalesce("early", "status").alias("reason"),
                    F.when(F.col("early").isNull(), F.col("doc_id")).cast("long").alias("doc_id"),
                    F.when(F.col("early").isNull(), F.col("line_no")).alias("line_no"))
            .where("reason is not null"))
