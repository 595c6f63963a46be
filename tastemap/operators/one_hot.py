"""One-hot encoding of integer ids, using the id as the vector index."""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import one_hot_vector

# Vector sizes are 32-bit integers, so this is the largest possible index.
MAX_VECTOR_INDEX = 2**31 - 2


def is_vector_index(identifier: Column) -> Column:
    """Return whether an id is a valid vector index, or null if the id is null."""
    return identifier.between(0, MAX_VECTOR_INDEX)


def has_encodable_ids(columns: Iterable[str]) -> Column:
    """Return whether all `columns` contain valid vector indices. Never null."""
    is_valid = reduce(operator.and_, (is_vector_index(F.col(name)) for name in columns))
    return F.coalesce(is_valid, F.lit(False))


@dataclass(frozen=True)
class IdEncoder:
    """One-hot encoder for id columns. Each vector size is the column's largest fitted id plus 1."""

    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Collection[str]) -> "IdEncoder":
        """Compute vector sizes, ignoring rows with any null or out-of-range id."""
        sizes = (F.coalesce(F.max(name) + 1, F.lit(0)) for name in columns)
        return cls(
            dict(
                zip(columns, df.filter(has_encodable_ids(columns)).agg(*sizes).first())
            )
        )

    def transform(
        self, df: DataFrame, outputs: Mapping[str, str], skip_invalid: bool = False
    ) -> DataFrame:
        """Add sparse one-hot vectors; `outputs` maps each id column to its output column.

        Rows with a null or out-of-range id raise ValueError, or are dropped with `skip_invalid`.
        """
        range_checks = (
            F.col(name).between(0, self.sizes[name] - 1) for name in outputs
        )
        is_valid = F.coalesce(reduce(operator.and_, range_checks), F.lit(False))
        if not skip_invalid and not df.filter(~is_valid).isEmpty():
            raise ValueError(
                f"{', '.join(outputs)} must hold ids from 0 to below {self.sizes}."
            )
        vectors = {
            outputs[name]: one_hot_vector(F.col(name), self.sizes[name])
            for name in outputs
        }
        return df.filter(is_valid).withColumns(vectors)


def one_hot_encode_ids(
    df: DataFrame, outputs: Mapping[str, str], skip_invalid: bool = False
) -> DataFrame:
    """Fit an `IdEncoder` on `df` and return the encoded DataFrame."""
    return IdEncoder.fit(df, outputs).transform(df, outputs, skip_invalid)
