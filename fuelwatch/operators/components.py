"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches, as `node` and `root`.

    `links` has two columns of comparable nodes, in any direction; repeated
    links and links of a node to itself do no harm. Each round moves every node to the
    least one near it, which takes about as many rounds as the logarithm of the
    longest path. Rounds are checkpointed in the cluster's shared folder.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node <> root").distinct().checkpoint())
    before = None
    while True:
        # Every node hands its greater neighbours to the least of its neighbours and itself.
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # Then every node and its smaller neighbours go to the least of these.
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).union(least))
        pairs = small.distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return pairs
        before = state
