"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.running_totals import with_running_total


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014), for all keys at once.

    Every key jumps forward from shard to shard under a generator seeded with
    the key itself; its shard is the last one reached below ``shards``. No
    table of ring positions exists, and one more shard moves only the keys
    whose next jump lands on it.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, that the key and the shard count decide."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jumped(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards), dtype="int32")

    return jumped(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int, order: str | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 inside the shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard once one more is appended: it differs
    from ``shard`` only for rows that move into the new shard. Rows with equal
    keys share a shard, and so do all rows with a null key. An empty table
    gives an empty result; existing columns of these names are replaced.

    Slots follow the key's hash or, if given, the whole numbers in the column
    ``order``, such as each row's position in the training order.
    """
    placed = df.drop("slot").withColumns({
        "shard": shard_of(F.col(key), shards),
        "grown_shard": shard_of(F.col(key), shards + 1),
    })
    return with_running_total(placed, F.col("shard"), key, F.lit(1), "slot", order)
