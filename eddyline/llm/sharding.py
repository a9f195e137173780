"""Assign documents to shards using a consistent hashing lookup table built from per-shard slot permutations.

This is Maglev hashing (Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer", 2016). Shards
claim their next preferred free slot in round-robin order, so allocations differ by at most one round, and few
documents move when a shard is added or removed. The table depends only on the shards, never on the data.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

# The largest prime below 2^20. Limits the size of the broadcast lookup table.
MAX_SLOTS = 1_048_573


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: int | Mapping[int, int], slots: int = 65_537) -> ShardTable:
        """Build a table for shards 0 to ``shards`` - 1, or for a mapping of shard ids to integer weights.

        A shard of weight 2 claims two slots per round. ``slots`` must be prime, should be at least 100 times the number
        of shards, and must stay the same for assignments to be stable.
        """
        weights = (
            dict.fromkeys(range(shards), 1)
            if isinstance(shards, int)
            else dict(sorted(shards.items()))
        )
        if not weights or min(weights.values()) < 1:
            raise ValueError("need at least one shard, and weights of 1 or more")
        if not sum(weights.values()) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"slots must be a prime between the total weight and {MAX_SLOTS}"
            )
        preferences = {shard: _slot_permutation(shard, slots) for shard in weights}
        round_robin = itertools.cycle(
            shard for shard, weight in weights.items() for _ in range(weight)
        )
        owners: dict[int, int] = {}
        for shard in itertools.islice(round_robin, slots):
            owners[next(slot for slot in preferences[shard] if slot not in owners)] = (
                shard
            )
        return cls(tuple(owners[slot] for slot in range(slots)))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "shard")
        )

    def place(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` to ``docs`` by hashing ``key``, replacing existing columns with those names.

        Rows with equal keys get the same shard, including duplicate rows and null keys. No shuffle is required.
        """
        slot = pmod(xxhash64(key), lit(len(self.owners))).cast("int")
        docs_with_slot = docs.withColumn("slot", slot).drop("shard")
        lookup = broadcast(self.frame(docs.sparkSession))
        return docs_with_slot.join(
            lookup, docs_with_slot["slot"] == lookup["slot"]
        ).drop(lookup["slot"])

    def write(self, docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
        """Write ``docs`` to a new directory with one ``shard=N`` partition per shard, and read the result back.

        The shuffle is a rebalance, so large shards are split across tasks and small ones are coalesced.
        """
        sharded_docs = self.place(docs, key)
        sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )
        return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. With a prime table size, any stride visits each slot once."""
    start, stride = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), slots - 1
    )
    start %= slots
    return ((start + step * (stride + 1)) % slots for step in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
