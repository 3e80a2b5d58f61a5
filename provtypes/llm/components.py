"""Connected components of a link table, by alternating star contraction.

Every round turns each node's neighbours towards its smallest neighbour, first
for the larger neighbours and then for the smaller ones, until every component
is a star around its smallest node.  Rounds are joins and aggregates over the
link table, each written to the checkpoint folder so a lost executor never
repeats earlier rounds; the number of rounds grows with the logarithm of the
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provtypes.operators.lineage import materialise


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one orderable type, the ends of each link.
    Returns ``node, root``: every node that has a link to another one and the
    smallest node it can reach.  Links with a null end or to the node itself
    say nothing and are skipped; an empty table gives an empty result."""
    a, b = links.columns
    u, v = F.greatest(F.col(a), F.col(b)), F.least(F.col(a), F.col(b))
    at = materialise(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(u.alias("u"), v.alias("v")).distinct(),
        "links",
    )
    mark = _mark(at)
    while mark[0]:
        both = at.unionByName(at.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        turned = large.join(least, "u")
        small = turned.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.withColumnRenamed("m", "v"))
        at = materialise(small.distinct(), "links")
        before, mark = mark, _mark(at)
        if before == mark:
            break
    return at.select(F.col("u").alias("node"), F.col("v").alias("root"))
