"""Similar configurations: exact set-similarity joins and their connected groups.

Pairs with Jaccard >= t are found with prefix filtering. Tokens are ordered by their
frequency within the component (rarest first); two sets with Jaccard >= t must share a
token among the first ``|A| - ceil(t * |A|) + 1`` tokens of each. Candidate pairs
therefore come from a join on rare prefix tokens with a size filter, never from all
pairs of a component, and each candidate is verified exactly on its full token sets.
Groups are the connected components of the similarity links, found by iterative
min-label propagation over the (small) link table, checkpointed every round.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confsift.session import ensure_checkpoint_dir


def _ceil_mul(n, t: Fraction):
    """ceil(t * n) for a column n, in exact integer arithmetic."""
    return ((n * F.lit(t.numerator) + F.lit(t.denominator - 1)) / F.lit(t.denominator)).cast("long")


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (group, id_a < id_b) whose token sets have Jaccard >= threshold.

    ``sets``: group, id, tokens (array<bigint>, distinct, non-empty). Returns group,
    id_a, id_b, inter, union, jaccard."""
    t = Fraction(threshold)
    toks = sets.select("group", "id", F.explode("tokens").alias("tok"))
    freq = toks.groupBy("group", "tok").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (toks.join(freq, ["group", "tok"])
              .groupBy("group", "id")
              .agg(F.array_sort(F.collect_list(F.struct("freq", "tok"))).alias("ordered")))
    size = F.size("ordered").cast("long")
    prefix_len = size - _ceil_mul(size, t) + 1
    prefixes = ranked.select("group", "id", size.alias("n"),
                             F.explode(F.slice("ordered", F.lit(1), prefix_len.cast("int"))).alias("p"))
    prefixes = prefixes.select("group", "id", "n", F.col("p.tok").alias("tok"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    cand = (a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.tok") == F.col("b.tok"))
                   & (F.col("a.id") < F.col("b.id"))
                   & (F.col("b.n") * F.lit(t.denominator) >= F.col("a.n") * F.lit(t.numerator))
                   & (F.col("a.n") * F.lit(t.denominator) >= F.col("b.n") * F.lit(t.numerator)))
            .select(F.col("a.group").alias("group"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
            .distinct())
    sa = sets.select("group", F.col("id").alias("id_a"), F.col("tokens").alias("ta"))
    sb = sets.select("group", F.col("id").alias("id_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb")).cast("long")
    union = (F.size("ta") + F.size("tb")).cast("long") - inter
    verified = (cand.join(sa, ["group", "id_a"]).join(sb, ["group", "id_b"])
                .select("group", "id_a", "id_b", inter.alias("inter"), union.alias("union")))
    return (verified.where(F.col("inter") * F.lit(t.denominator) >= F.col("union") * F.lit(t.numerator))
            .withColumn("jaccard", F.col("inter") / F.col("union")))


def connected_groups(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                     checkpoint_every: int = 4) -> DataFrame:
    """Connected components by min-label propagation.

    ``nodes``: node, label (the label each node starts with; the smallest label of a
    component wins). ``edges``: src, dst. Returns node, label. Runs until no label
    changes. Each round's labels are persisted, and every ``checkpoint_every`` rounds
    they are checkpointed to the shared folder so the lineage stays short."""
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = nodes.select("node", "label").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "label", F.lit(False).alias("own")))
        mine = labels.select("node", "label", F.lit(True).alias("own"))
        new = (mine.unionByName(offered).groupBy("node")
               .agg(F.min("label").alias("label"), F.min(F.when(F.col("own"), F.col("label"))).alias("old")))
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        changed = new.where(F.col("label") < F.col("old")).limit(1).count()
        new = new.drop("old")
        if rounds % checkpoint_every == 0:
            new = new.checkpoint()
        labels = new
        if changed == 0:
            return labels


def similar_config_groups(spark: SparkSession, object_configs: DataFrame,
                          threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Families of configurations whose leaf-path sets are transitively similar.

    Configurations with identical path sets are one node (their similarity is 1), so
    a popular shape adds no pairs at all."""
    shaped = object_configs.select(
        "component_id", "config_id",
        F.col("profile.paths").alias("paths"),
        F.xxhash64(F.lit("shape"), F.array_join("profile.paths", "\u0000")).alias("shape"))
    shapes = (shaped.groupBy("component_id", "shape")
              .agg(F.first("paths").alias("paths"), F.min("config_id").alias("first_config")))
    node = F.concat_ws("\u0000", F.coalesce("component_id", F.lit("\u0001")), F.col("shape").cast("string"))
    sets = shapes.select(F.coalesce("component_id", F.lit("\u0001")).alias("group"), node.alias("id"),
                         F.array_distinct(F.transform("paths", lambda p: F.xxhash64(p))).alias("tokens"))
    pairs = similar_pairs(sets, threshold)
    labels = connected_groups(
        spark, shapes.select(node.alias("node"), F.col("first_config").alias("label")),
        pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    grouped = shaped.withColumn("node", node).join(labels, "node").withColumnRenamed("label", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("component_id", "config_id", "group_id", "group_size")


def near_duplicate_configs(object_configs_tokens: DataFrame, threshold: Fraction = Fraction(9, 10)) -> DataFrame:
    """Pairs of configurations of one component whose leaf tokens
    ('<path>=<value>') have Jaccard >= threshold, with the exact similarity."""
    sets = object_configs_tokens.select(
        F.coalesce("component_id", F.lit("\u0001")).alias("group"), F.col("config_id").alias("id"),
        F.array_distinct(F.transform("tokens", lambda p: F.xxhash64(p))).alias("tokens"), "component_id")
    comp = sets.select("group", "component_id").distinct()
    pairs = similar_pairs(sets.drop("component_id"), threshold)
    return (pairs.join(comp, "group")
            .select("component_id", F.col("id_a").alias("config_id_a"), F.col("id_b").alias("config_id_b"),
                    F.col("jaccard").alias("similarity")))
