"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one key are split into where a key may hold many of them.
PARTS = 16


def part_of(column: str) -> Column:
    """The part, from 0 to ``PARTS - 1``, that a row falls into by ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int").alias("part")


def smallest_of_groups(rows: DataFrame, group: str, member: str, value: str) -> DataFrame:
    """``member`` and the smallest ``value`` of its ``group``.

    Groups are cut into parts, so no task gets all members of a large one; only
    a row for each part meets the group's other parts.
    """
    rows = rows.select(group, member, value, part_of(member))
    parts = rows.groupBy(group, "part").agg(F.min(value).alias("least"))
    least = parts.select(group, "part", F.min("least").over(Window.partitionBy(group)).alias("least"))
    return rows.drop(value).join(least, [group, "part"]).select(member, F.col("least").alias(value))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node in ``links`` (longs ``a, b``): ``node, root``.

    The root is the smallest node of a component.  Every node points to a node
    of its component that isn't larger.  A round lets each node, and the node
    it points to, point to the smallest that its neighbours point to, and then
    follows pointers twice as far; rounds go on until none changes.  Each
    round's pointers are checkpointed, so a lost executor costs one round.
    A node that many point to is looked up once for each part of them.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).checkpoint()
    at = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = both.join(at.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("low"))
        near = near.join(at, "node").select("node", "root", F.least("root", "low").alias("low"))
        hooked = near.filter("low < root").groupBy(F.col("root").alias("node")).agg(F.min("low").alias("hook"))
        lower = near.join(hooked, "node", "left").select("node", F.least("low", "hook").alias("root"), F.col("root").alias("was"), part_of("node"))
        further = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        further = lower.select("root", "part").distinct().join(further, "root")
        step = lower.join(further, ["root", "part"]).select("node", F.col("next").alias("root"), (F.col("next") < F.col("was")).alias("moved")).checkpoint()
        at = step.select("node", "root")
        if step.filter("moved").isEmpty():
            return at
