"""Placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of the table, a prime. Shares differ by about shards / SLOTS at most.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot.

    Every shard has its own order of preference, a permutation of the slots that
    follows from its name. The shards take turns, each claiming its next free
    slot, until none is left: shares are even to one slot, and when a shard goes,
    most slots of the others stay theirs. ``slots`` must be prime.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("give at least one shard, no name twice, and no more shards than slots")
    start = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner, free = np.full(slots, -1, np.int32), slots
    at = start.copy()
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def place(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Adds ``shard``, the name of the shard that each row belongs to.

    A row's slot is the hash of its key, so equal keys share a shard, and null
    keys do too. The table has a fixed number of slots, whatever the data, and is
    broadcast; the rows aren't shuffled. An own column ``shard`` is replaced.
    """
    owners = pa.array(shards).take(pa.array(lookup_table(shards, slots)))
    table = rows.sparkSession.createDataFrame(pa.table({"__slot": np.arange(slots, dtype=np.int32), "__shard": owners}))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    kept = [c for c in rows.columns if c != "shard"]
    return (
        rows.withColumn("__slot", slot)
        .join(F.broadcast(table), "__slot")
        .select(*[F.col(f"`{c}`") for c in kept], F.col("__shard").alias("shard"))
    )


def write_shards(rows: DataFrame, shards: Sequence[str], path: str, key: str = "doc_id") -> None:
    """Write the rows under ``path``, one folder ``shard=<name>`` for each shard."""
    place(rows, shards, key).write.partitionBy("shard").parquet(path)
