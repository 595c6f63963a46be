"""Helpers for joining results back to wide rows, such as documents, without a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap in `split_by_key_bitmap` has 2^26 bits, stored as at most 2^20 rows of 64 bits each.
_BITMAP_BITS = 26


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(id_column: Column | str, *content_columns: Column | str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same id but different content."""
    identifier = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.struct(
        identifier.alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of wide values."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def split_by_key_bitmap(
    df: DataFrame, key: Column | str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate rows whose key may be in the single-column `keys`, and the rest.

    Membership is tested against a bounded-size broadcast bitmap, so `df` is not shuffled and only
    the candidates need an exact join. A saturated bitmap yields more false positives but never
    false negatives. The keys on both sides must have the same type.
    """

    def bit_index(value: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - _BITMAP_BITS)

    word_column = unique_column_name(df, "bitmap_word")
    bits_column = unique_column_name(df, "bitmap_bits")
    bitmap = (
        keys.select(bit_index(keys.columns[0]).alias("position"))
        .groupBy(F.shiftright("position", 6).alias(word_column))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(position % 64))")).alias(bits_column))
    )
    joined = df.join(
        F.broadcast(bitmap),
        F.shiftright(bit_index(key), 6) == F.col(word_column),
        "left",
    )
    is_set = (
        F.getbit(F.coalesce(bits_column, F.lit(0)), (bit_index(key) % 64).cast("int"))
        == 1
    )
    return joined.filter(is_set).drop(word_column, bits_column), joined.filter(
        ~is_set
    ).drop(word_column, bits_column)
