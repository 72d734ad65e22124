"""Choosing a few diverse, recent, meaningful samples per component.

Candidates are eligible items whose JSON parses, minus configurations named for
testing, items without content and exact duplicates (the newest copy stays). A
configuration's *shape* is the sorted set of its leaf paths; shapes alternate in the
final order, common shapes first, newest first within a shape.

All per-group orderings run through ``number_rows`` or ``top_within``, so a
component, shape or fingerprint that holds a third of all items is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confsift.functions.udfs import config_profile, is_json_text, item_profile, spread
from confsift.operators.items import distinct_rows, eligible_configurations, item_order
from confsift.operators.ordinal import number_rows, top_within
from confsift.policy import Policy
from confsift.session import ensure_checkpoint_dir

DEFAULT_SAMPLES = 10
DEFAULT_TOP_PATHS = 20

# Words that mark a configuration name as made for testing, matched case-insensitively
# when no letter stands directly before or after them.
TEST_NAME_PATTERN = r"(?iu)(?<!\p{L})(test|tmp|dummy)(?!\p{L})"


def items_with_texts(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
                     policy: Policy) -> DataFrame:
    """Eligible items with config_name, config_json and config_row_json."""
    cfg = eligible_configurations(configurations, jobs, policy).select(
        "component_id", "config_id", "job_start_at", "config_name", "config_json")
    return cfg.join(distinct_rows(config_rows), "config_id", "left")


def row_parses(row_json: Column) -> Column:
    """A NULL or empty row counts as {}; other row texts must be one JSON value."""
    return row_json.isNull() | (row_json == "") | is_json_text(row_json)


def parsed_items(items: DataFrame) -> DataFrame:
    """Items whose configuration and row texts both parse."""
    return items.where(is_json_text(F.col("config_json")) & row_parses(F.col("config_row_json")))


def with_profile(items: DataFrame, **others: Column) -> DataFrame:
    """Add the item's profile (configuration an object?, key count, content in the
    configuration or the row, leaf paths, fingerprint), parsed once per item, and a hash
    of the configuration's shape. ``others`` are columns that Python makes of the same texts, which
    then go to it only once."""
    return (spread(items).withColumns({"profile": item_profile(F.col("config_json"), F.col("config_row_json")), **others})
            .withColumn("shape_hash", F.sha2(F.array_join(F.col("profile.paths"), "\u0000"), 256)))


def is_test_name(name: Column) -> Column:
    return F.coalesce(name.rlike(TEST_NAME_PATTERN), F.lit(False))


def drop_test_configs(items: DataFrame) -> DataFrame:
    return items.where(~is_test_name(F.col("config_name")))


def drop_purposeless(profiled: DataFrame) -> DataFrame:
    """Keep items whose configuration is a non-empty object and whose configuration or
    row holds a scalar leaf that is neither null nor ''."""
    row_content = F.coalesce(F.col("profile.row_has_content"), F.lit(False))
    return profiled.where(F.coalesce(F.col("profile.is_object"), F.lit(False))
                          & (F.col("profile.n_keys") > 0)
                          & (F.coalesce(F.col("profile.has_content"), F.lit(False)) | row_content))


def drop_duplicates(profiled: DataFrame) -> DataFrame:
    """Keep the newest item per (component, JSON-equal configuration and row), with
    ``n_copies``: the size of its group. Takes items with their profile."""
    fp = profiled.withColumn("fingerprint", F.col("profile.fingerprint"))
    return (top_within(fp, ["component_id", "fingerprint"], item_order(), 1, "__copy", ["config_id", "row_id"],
                       group_size="n_copies")
            .drop("__copy"))


def candidates(configurations: DataFrame, jobs: DataFrame, config_rows: DataFrame,
               policy: Policy) -> DataFrame:
    """Sample candidates: parsed items whose configuration is an object, minus test
    names, purposeless items and duplicates, with profile and shape hash."""
    return candidates_from(items_with_texts(configurations, jobs, config_rows, policy))


CANDIDATE_COLUMNS = ["component_id", "config_id", "row_id", "job_start_at", "shape_hash", "n_copies"]


def candidates_from(items_with_text: DataFrame) -> DataFrame:
    """Candidates among given items (component_id, config_id, row_id, job_start_at,
    config_name, config_json, config_row_json), as narrow rows (CANDIDATE_COLUMNS)
    checkpointed to the shared folder: the Python profile runs once, and the later
    orderings, which use the candidates several times, start from a short lineage."""
    profiled = with_profile(drop_test_configs(items_with_text))  # items that don't parse have an empty profile
    profiled = profiled.where(F.coalesce(F.col("profile.is_object"), F.lit(False)))
    cands = drop_duplicates(drop_purposeless(profiled)).select(*CANDIDATE_COLUMNS)
    ensure_checkpoint_dir(cands.sparkSession)
    return cands.checkpoint()


def with_support(cands: DataFrame) -> DataFrame:
    """Add ``support``: distinct candidate configurations of the component sharing the
    item's shape."""
    support = (cands.groupBy("component_id", "shape_hash")
               .agg(F.count_distinct("config_id").alias("support"))
               .withColumnRenamed("component_id", "__cid").withColumnRenamed("shape_hash", "__shape"))
    cond = [F.col("component_id").eqNullSafe(F.col("__cid")), F.col("shape_hash") == F.col("__shape")]
    return cands.join(support, cond, "inner").drop("__cid", "__shape")


def diverse_order(cands: DataFrame) -> DataFrame:
    """Number each component's candidates: position within their shape first, then
    support descending, then recency."""
    ranked = number_rows(with_support(cands), ["component_id", "shape_hash"], item_order(), "r")
    order = [F.col("r").asc(), F.col("support").desc()] + item_order()
    return number_rows(ranked, ["component_id"], order, "diverse_rank")


def top_samples(cands: DataFrame, n: int = DEFAULT_SAMPLES) -> DataFrame:
    """The first ``n`` rows of the diverse order per component. Only the first ``n``
    items of each shape can qualify, so each (component, shape) is cut to ``n`` first."""
    within_shape = top_within(with_support(cands), ["component_id", "shape_hash"], item_order(), n, "r",
                              ["config_id", "row_id"])
    order = [F.col("r").asc(), F.col("support").desc()] + item_order()
    return top_within(within_shape, ["component_id"], order, n, "sample_no", ["config_id", "row_id"])


def top_up(fetch_requests: DataFrame, ordered: DataFrame, n: int = DEFAULT_SAMPLES) -> DataFrame:
    """Per request: further unused candidates up to ``n`` samples in total.

    ``used`` counts the request's distinct skipped ids that are candidate configurations
    of its component; the first ``n - used`` non-skipped candidates follow."""
    from confsift.operators.payload import request_skips, valid_requests
    reqs = valid_requests(fetch_requests).select("request_id", "component_id")
    skips = request_skips(fetch_requests)
    cand_cfgs = ordered.select("component_id", "config_id").distinct()
    used = (reqs.join(skips, "request_id").join(cand_cfgs, ["component_id", "config_id"], "inner")
            .groupBy("request_id").agg(F.count_distinct("config_id").alias("used")))
    skipped_items = (reqs.join(skips, "request_id")
                     .join(ordered.select("component_id", "config_id"), ["component_id", "config_id"], "inner")
                     .groupBy("request_id").agg(F.count(F.lit(1)).alias("n_skipped_items")))
    need = (reqs.join(used, "request_id", "left").join(skipped_items, "request_id", "left")
            .withColumn("need", F.greatest(F.lit(n) - F.coalesce("used", F.lit(0)), F.lit(0)))
            .withColumn("reach", F.col("need") + F.coalesce("n_skipped_items", F.lit(0))))
    pool = (need.where(F.col("need") > 0)
            .join(ordered.select("component_id", "diverse_rank", "config_id", "row_id"), "component_id", "inner")
            .where(F.col("diverse_rank") <= F.col("reach"))
            .join(skips, ["request_id", "config_id"], "left_anti"))
    return (top_within(pool, ["request_id"], [F.col("diverse_rank").asc()], F.col("need"), "fill_no",
                       ["config_id", "row_id"])
            .select("request_id", "fill_no", "config_id", "row_id"))


def distinct_object_configs(configurations: DataFrame, jobs: DataFrame, policy: Policy) -> DataFrame:
    """Distinct eligible configurations whose JSON parses to an object, with leaf paths."""
    cfg = eligible_configurations(configurations, jobs, policy).select("component_id", "config_id", "config_json")
    prof = spread(cfg.where(is_json_text(F.col("config_json")))).withColumn("profile",
                                                                          config_profile(F.col("config_json")))
    return prof.where(F.coalesce(F.col("profile.is_object"), F.lit(False)))


def shape_support(object_configs: DataFrame) -> DataFrame:
    shaped = object_configs.withColumn("shape_hash", F.sha2(F.array_join(F.col("profile.paths"), "\u0000"), 256))
    return (shaped.groupBy("component_id", "shape_hash")
            .agg(F.first("profile.paths").alias("shape"), F.count(F.lit(1)).alias("n_configs"))
            .select("component_id", "shape", "n_configs"))


def top_key_paths(object_configs: DataFrame, n: int = DEFAULT_TOP_PATHS) -> DataFrame:
    """Per component, the ``n`` leaf paths held by the most configurations."""
    counts = (object_configs.select("component_id", F.explode("profile.paths").alias("path"))
              .groupBy("component_id", "path").agg(F.count(F.lit(1)).alias("n_configs")))
    return (top_within(counts, ["component_id"], [F.col("n_configs").desc(), F.col("path").asc()], n, "rank",
                       ["path"])
            .select("component_id", "rank", "path", "n_configs"))
