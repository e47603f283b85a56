"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the smallest node it reaches.

    Returns node, component for every node but the smallest of each component.
    NULL ends and links of a node to itself say nothing.  Both steps replace a
    node's neighbours by the smallest of them, so that after a few turns every
    link leads straight to its component.  Each turn's links are written to the
    shared folder.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                              F.least("a", "b").alias("low")).distinct(), "links")
    mark = _fingerprint(now)
    while True:
        ends = now.union(now.select("low", "node")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        large = (ends.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("low")).distinct())
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .union(least).distinct())
        now, before = stored(small, "links"), mark
        mark = _fingerprint(now)
        if mark == before:
            return now.toDF("node", "component")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
