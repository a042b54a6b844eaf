"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour."""
    return links.groupBy("node").agg(F.min("to").alias("low"))


def _state(links: DataFrame) -> tuple:
    """Tells whether a step changed the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has two columns of ids. Each step hooks neighbours to the
    smallest node near them, so paths shorten geometrically. Only minima are
    gathered per node, never lists of neighbours. An earlier result may be
    passed with new links added to it, which takes fewer steps than all links.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links = saved(links, "components")
    before = _state(links)
    if not before[0]:
        return links.withColumnRenamed("to", "component")
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        hooked = (
            both.join(_lowest(both), "node")
            .filter(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
            .distinct()
        )
        low = _lowest(hooked)
        links = saved(
            hooked.join(low, "node")
            .select(F.col("to").alias("node"), F.col("low").alias("to"))
            .filter(F.col("node") != F.col("to"))
            .unionByName(low.withColumnRenamed("low", "to"))
            .distinct(),
            "components",
        )
        now = _state(links)
        if now == before:
            return links.withColumnRenamed("to", "component")
        before = now
