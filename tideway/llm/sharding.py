"""Stable placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, so that every step length visits all slots.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard's number for each slot.

    Each shard prefers the slots in an order of its own: a start and a step,
    both hashed from its name.  The shards take turns to claim their next free
    slot, so their shares differ by one slot at most, and a shard that leaves
    or joins moves few of the other slots.  ``slots`` must be prime and should
    be a hundred times the number of shards or more.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, no more than there are slots")
    if slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above 2")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        order.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for k, turn in enumerate(order):
            while table[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            table[turn[0]] = k
            free -= 1
            if not free:
                break
    return table


def _slots(spark: SparkSession, table: list[int]) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(table, separators=(",", ":"))), "array<int>")
    return spark.range(1).select(F.posexplode(parsed).alias("_slot", "_shard"))


def place_on_shards(docs: DataFrame, keys: list[str], shards: int | list[str] = 64, slots: int = SLOTS,
                    into: str = "shard") -> DataFrame:
    """Add the number of its shard to every row.

    A row's place follows from its keys alone, whatever else the table holds,
    so later runs and added rows agree.  Rows with equal keys share a shard.
    Nulls count as values of their own; name a second key, such as the text,
    if many rows lack the first.  All columns stay; one named ``into`` is
    replaced.  The table of slots is broadcast: its size is fixed.
    """
    names = [f"shard-{k}" for k in range(shards)] if isinstance(shards, int) else shards
    table = _slots(docs.sparkSession, lookup_table(names, slots))
    slot = F.pmod(F.xxhash64(*[F.struct(F.col(k).isNull(), F.col(k)) for k in keys]), F.lit(slots)).cast("int")
    return (docs.drop(into).withColumn("_slot", slot).join(F.broadcast(table), "_slot")
            .drop("_slot").withColumnRenamed("_shard", into))
