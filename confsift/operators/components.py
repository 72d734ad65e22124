"""Connected components of a link table by repeated contraction.

In every round each node joins the neighbour (or itself) whose hash is lowest, with a new
hash each round, and the links are redrawn between the nodes that were joined to. A round
keeps connected nodes connected and removes a constant share of the remaining nodes on
average, so long chains need only a logarithmic number of rounds. Nodes without links
left are done. The choices of all rounds are then followed from the last to the first.

Both the links and the choices of a round are written to the shared folder, so no round
depends on the memory of an executor. The lowest neighbour is a partially aggregated
minimum, so a node with very many links does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsift.sources.shared import shared_table


def connected_components(links: DataFrame) -> DataFrame:
    """``links``: a, b of one type, in any direction, repeats and loops allowed.

    Returns node, component: one row for each node that has a link to another node, where
    ``component`` is the same (arbitrary) node for all connected ones."""
    links = shared_table(links.select("a", "b").where("a <> b").distinct(), "links")
    choices = []
    while links.limit(1).count():
        seed = F.lit(len(choices))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = (both.groupBy(F.col("a").alias("node"))
                  .agg(F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("n"))).alias("near")))
        own = F.struct(F.xxhash64(seed, "node").alias("h"), F.col("node").alias("n"))
        choice = shared_table(lowest.select("node", F.least("near", own)["n"].alias("into")), "choices")
        choices.append(choice)
        links = shared_table(
            links.join(choice.toDF("a", "a_into"), "a").join(choice.toDF("b", "b_into"), "b")
            .where("a_into <> b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(),
            "links")
    if not choices:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = choices.pop().toDF("node", "component")
    while choices:
        later = found.toDF("into", "component")
        found = shared_table(
            choices.pop().join(later, "into", "left")
            .select("node", F.coalesce("component", "into").alias("component")), "components")
    return found
