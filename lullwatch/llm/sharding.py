"""Assign rows to named shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slots are distributed
almost evenly, and adding or removing a shard moves few of the other shards' rows. The table size is
independent of the data, so it is broadcast: assigning a row takes one hash and one lookup.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

DEFAULT_SLOTS = 65_537
# Limits the broadcast size. 100 slots per shard keep slot counts within 1% of each other.
MAX_SLOTS = 1 << 21

Shards = Sequence[str] | Mapping[str, int]


def generate_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of `shards`.

    If `shards` is a mapping, its values are integer weights: the slots claimed per round.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > slots:
        raise ValueError(
            "Shards need positive weights that add up to at most the slots"
        )
    preferences = {shard: _iter_preferred_slots(shard, slots) for shard in weights}
    fill_order = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard = [None] * slots
    for shard in islice(cycle(fill_order), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add a `shard` column without a shuffle.

    The shard depends only on the key cast to a string, so duplicate rows are co-located and all
    null keys go to one shard. An existing `shard` column is replaced; other columns pass through
    unchanged. Empty input gives empty output.
    """
    lookup_table = pa.table(
        {"slot": range(slots), "shard": build_lookup_table(shards, slots)}
    )
    lookup_df = df.sparkSession.createDataFrame(lookup_table).alias("owners")
    slot = pmod(xxhash64(df[key].cast("string")), lit(slots))
    sharded_df = df.alias("placed").join(
        broadcast(lookup_df), slot == col("owners.slot"), "left"
    )
    return sharded_df.drop(col("placed.shard"), col("owners.slot"))


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Shards,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the rows as Parquet to `folder/shard=<name>/`, and read them back.

    The folder must not already exist. A large shard, such as one with a hot key, is written by
    several tasks. Rows are assigned as in `assign_shards`; an empty shard gets no directory.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def plan_resharding(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Count the rows (`n_rows`) that resharding would move from each `source` to each `target`."""
    keys = df.select(col(key).alias("key"))
    old_assignments = assign_shards(keys, old_shards, "key", slots).withColumnRenamed(
        "shard", "source"
    )
    assignments = assign_shards(
        old_assignments, new_shards, "key", slots
    ).withColumnRenamed("shard", "target")
    moved_df = assignments.filter(col("source") != col("target"))
    return moved_df.groupBy("source", "target").agg(F.count("*").alias("n_rows"))


def _iter_preferred_slots(shard: str, slots: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. `slots` is prime, so any step visits all."""
    quotient, offset = divmod(xxhash.xxh3_128_intdigest(shard.encode()), slots)
    step = quotient % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
