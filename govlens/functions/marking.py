"""Telling which rows of a large table may have a key from a list, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Size of the map of listed keys: from 4 KB to 32 MB.
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 28


def mark_listed(rows: DataFrame, key: Column, listed: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``: false only if ``key``, a 64-bit hash, is not in
    the only column of ``listed``. A few keys that are not in it are marked too.

    Listed keys set bits of a map that every task gets. It has 32 bits for each key,
    up to MOST_BITS, so it stays small for any table."""
    listed = listed.toDF("_key")
    wanted = listed.agg(F.count(F.lit(1)) * F.lit(32)).scalar()
    bits = F.least(F.greatest(wanted, F.lit(LEAST_BITS)), F.lit(MOST_BITS))
    bitmaps = (
        listed.select((F.pmod("_key", bits) + 1).alias("_bit"))
        .select(F.bitmap_bucket_number("_bit").alias("_part"), F.bitmap_bit_position("_bit").alias("_bit"))
        .repartition("_part")
        .groupBy("_part")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    at = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
    return (
        rows.withColumn("_bit", F.pmod(key, bits) + 1)
        .withColumn("_part", F.bitmap_bucket_number("_bit"))
        .join(F.broadcast(bitmaps), "_part", "left")
        .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(name))
    )
