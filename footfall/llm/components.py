"""Connected components of a graph given by its links.

Links are rewired in rounds until every node points at the smallest node it
can reach: first each node's larger neighbours are linked to its smallest
neighbour, then its smaller ones. No round holds more links than the graph
has, and the number of rounds grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize


def _rewire(links: DataFrame) -> DataFrame:
    """For links (node, other): link every other and the node itself to the smallest of them."""
    least = materialize(links.groupBy("node").agg(F.min("other").alias("least")))
    return links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"), F.col("node").alias("via"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node that has a link and is not itself the smallest it can reach.

    ``links`` has two columns of the same ordered type. Self-links and repeated
    links are allowed.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .where("node <> other").distinct())
    mark = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == mark:
            return stars.toDF("node", "root")
        mark = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_rewire(both).where("node > via")
                  .select("node", F.least("other", "via").alias("other")).distinct())
        larger = materialize(larger)
        smaller = _rewire(larger)
        stars = materialize(smaller.select("node", "other").unionByName(smaller.select(F.col("via").alias("node"), "other"))
                            .where("node <> other").distinct())
