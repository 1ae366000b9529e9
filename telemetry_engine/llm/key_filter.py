"""Pick a few rows out of a table of long texts without shuffling the texts.

A bitmap of fixed size marks the hashes of the wanted keys. Rows whose bit is
clear are certainly not wanted and stay where they are; only the others meet
the exact keys in a join. The bitmap never grows: if very many keys fill it up,
more rows go through the join and the result is the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32_768
BUCKETS = 1024


def _bit(key: Column | str) -> Column:
    """The bit of a key, counted from 1 as Spark's bitmap functions do."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS * BUCKET_BITS)) + 1


def key_bitmap(bits: DataFrame) -> np.ndarray:
    """The bitmap, as bytes, in which each bit listed in the column ``bit`` is set."""
    rows = (
        bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    whole = np.zeros((BUCKETS, BUCKET_BITS // 8), dtype=np.uint8)
    for row in rows:
        whole[row.bucket - 1] = np.frombuffer(bytes(row.bits), dtype=np.uint8)
    return whole.reshape(-1)


def bit_is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at these places, counted from 0, are set."""
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def may_be_listed(keys: DataFrame, key: str):
    """A function from a key column to a boolean column: false only for keys that ``keys`` lacks."""
    shared = keys.sparkSession.sparkContext.broadcast(key_bitmap(keys.select(_bit(key).alias("bit"))))

    @F.pandas_udf("boolean")
    def marked(bit: pd.Series) -> pd.Series:
        return pd.Series(bit_is_set(shared.value, bit.to_numpy(dtype=np.int64) - 1))

    return lambda column: marked(_bit(column))


def without_keys(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key ``dropped`` does not list; rows without a key stay."""
    marked = may_be_listed(dropped, key)
    unsure = rows.where(marked(key)).join(dropped.select(key), key, "left_anti").select(*rows.columns)
    return rows.where(~marked(key)).unionAll(unsure)


def with_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key ``wanted`` lists, with the other columns of ``wanted``."""
    return rows.where(may_be_listed(wanted, key)(key)).join(wanted, key)
