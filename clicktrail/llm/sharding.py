"""Stable placement of rows on named shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose
size is a prime.  Shards take turns, each claiming its most preferred free
slot, until the table is full.  All shards get the same share to within one
slot, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_table(shards: Sequence[str], size: int) -> list[int]:
    """Index of the shard that owns each slot; ``size`` must be a prime above the number of shards."""
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be distinct and at least one")
    if size <= len(shards) or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime above {len(shards)}, not {size}")
    starts, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        starts.append(int.from_bytes(digest[:8]) % size)
        steps.append(int.from_bytes(digest[8:16]) % (size - 1) + 1)
    owner, free = [-1] * size, size
    while True:
        for shard, step in enumerate(steps):
            slot = starts[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot], starts[shard] = shard, (slot + step) % size
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int) -> DataFrame:
    """The lookup table as rows ``slot, shard``: ``size`` rows, whatever the data."""
    schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("shard", T.StringType())])
    return spark.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, size))], schema)


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = 65_537) -> DataFrame:
    """``df`` with the shard of each row in a last column ``shard``.

    The rows stay where they are: each is looked up in the broadcast slot
    table by a hash of its ``keys``.  Rows with equal keys, repeated rows and
    rows whose keys are null among them, share a shard.  A column named
    ``shard`` that ``df`` already has is replaced.
    """
    row = F.struct(*[c for c in df.columns if c != "shard"]).alias("row")
    placed = df.select(row, F.pmod(F.xxhash64(*keys), F.lit(size)).alias("slot"))
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, size)), "slot").select("row.*", "shard")
