"""Balanced, stable assignment of documents to shards using Maglev consistent hashing.

Follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard's name is hashed to a preference list over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts differ by at most one between shards,
and adding or removing a shard reassigns few documents other than that shard's own.
"""

from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

TABLE_SIZE = 65_537

# Capped because the lookup table is broadcast. This allows 20,000 shards with about 100 slots each.
MAX_TABLE_SIZE = 2**21


def shard_names(n_shards: int) -> list[str]:
    """Return ``n_shards`` sequential shard names. Existing names are stable as the count grows."""
    return [f"shard-{n:05d}" for n in range(n_shards)]


def build_lookup_table(
    shards: Sequence[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    if table_size > MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"table_size must be a prime up to {MAX_TABLE_SIZE}, not {table_size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError(
            f"between 1 and {table_size} shards with distinct names are needed"
        )
    preferences = {shard: _iter_preferred_slots(shard, table_size) for shard in shards}
    slot_to_shard: list = [None] * table_size
    for shard in islice(cycle(sorted(shards)), table_size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, using a broadcast join to avoid a shuffle.

    Assignment depends only on ``key_cols``, so texts may be null, empty or of any length. Rows with
    the same key, including a null key, go to the same shard. Empty input returns no rows.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    hashed_df = docs.withColumn(
        "slot", pmod(xxhash64(*key_cols), lit(table_size))
    ).drop("shard")
    lookup_df = docs.sparkSession.createDataFrame(lookup_table)
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Assign shards, write the rows as Parquet to ``output_dir/shard=<name>`` and read them back.

    ``output_dir`` must not already exist. Rows in each file are sorted by slot, which puts the
    documents in pseudo-random order. Large shards are split across multiple tasks, and empty shards
    get no partition directory.
    """
    sharded_df = assign_shards(docs, shards, key_cols, table_size)
    rebalanced_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    rebalanced_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _iter_preferred_slots(shard: str, table_size: int) -> Iterator[int]:
    """Return the shard's probe sequence, which covers every slot because ``table_size`` is prime."""
    start = xxh3_64_intdigest(shard.encode(), seed=1) % table_size
    step = xxh3_64_intdigest(shard.encode(), seed=2) % (table_size - 1) + 1
    return (slot % table_size for slot in count(start, step))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
