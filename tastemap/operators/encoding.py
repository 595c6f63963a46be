"""A reusable encoder that assembles categorical and numeric columns into a feature vector."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.numbers import is_finite
from tastemap.functions.vectors import sparse_vector
from tastemap.operators.columns import create_literal_df
from tastemap.operators.vocabulary import Vocabulary

_MAX_DENSE_SIZE = 32
_LAYOUT_SCHEMA = "categorical array<string>, numeric array<string>, sizes array<int>, baseline string"


@dataclass(frozen=True)
class FeatureColumns:
    """Names of the categorical and numeric input columns."""

    categorical: Sequence[str]
    numeric: Sequence[str]

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def is_complete(self) -> Column:
        """Check that categorical values are non-null and numeric values are finite. Never null."""
        checks = [F.col(name).isNotNull() for name in self.categorical]
        checks += [is_finite(F.col(name)) for name in self.numeric]
        return reduce(operator.and_, checks)


@dataclass(frozen=True)
class TabularEncoder:
    """One-hot encodes the categorical columns and appends the unscaled numeric columns.

    Categories are ordered by frequency. Each column's reference category (`baseline`) is dropped so
    that a model with an intercept has a unique solution.
    """

    columns: FeatureColumns
    vocabulary: Vocabulary
    baseline: Literal["rarest", "commonest"] = "rarest"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: FeatureColumns,
        baseline: Literal["rarest", "commonest"] = "rarest",
    ) -> "TabularEncoder":
        """Fit the category vocabulary on the complete rows."""
        vocabulary = Vocabulary.fit(
            df.filter(columns.is_complete()), columns.categorical
        )
        return cls(columns, vocabulary, baseline)

    @property
    def spark(self) -> SparkSession:
        return self.vocabulary.table.sparkSession

    @property
    def spans(self) -> dict[str, range]:
        """The index range of each input column in the feature vector."""
        spans, offset = {}, 0
        for name in self.columns.names:
            width = (
                1
                if name in self.columns.numeric
                else max(self.vocabulary.sizes[name] - 1, 0)
            )
            spans[name] = range(offset, offset + width)
            offset += width
        return spans

    @property
    def size(self) -> int:
        """The number of features."""
        return sum(map(len, self.spans.values()))

    def transform(
        self, df: DataFrame, handle_invalid: Literal["error", "skip", "keep"] = "error"
    ) -> DataFrame:
        """Add a `features` vector column, which is sparse above `_MAX_DENSE_SIZE` features.

        A row is invalid if it is incomplete or has an unseen category. For such rows, 'error' fails
        the job, 'skip' drops them, and 'keep' zero-fills invalid values and adds an `is_valid` flag.
        """
        indexed, is_valid = df, self.columns.is_complete()
        index_cols = {name: f"_{name}_index" for name in self.columns.categorical}
        for name, index_col in index_cols.items():
            indexed = self.vocabulary.index(indexed, name, index_col)
            is_valid &= F.col(index_col).isNotNull()

        active_positions = {
            name: self._position(name, F.col(index_col))
            for name, index_col in index_cols.items()
        }
        vector = (
            self._dense(active_positions)
            if self.size <= _MAX_DENSE_SIZE
            else self._sparse(active_positions)
        )
        output_cols = [*df.columns, vector.alias("features")]
        if handle_invalid == "keep":
            return indexed.select(*output_cols, is_valid.alias("is_valid"))
        if handle_invalid == "skip":
            return indexed.filter(is_valid).select(output_cols)
        if handle_invalid == "error":
            check = F.assert_true(
                is_valid, "A row is incomplete or has an unseen category."
            )
            return indexed.filter(check.isNull()).select(output_cols)
        raise ValueError("handle_invalid must be 'error', 'skip' or 'keep'.")

    def terms(self) -> DataFrame:
        """Return feature names as `(position, term)`, using 'column=value' for one-hot features."""
        numeric_terms = [
            (self.spans[name].start, name) for name in self.columns.numeric
        ]
        terms = create_literal_df(
            self.spark, "position int, term string", numeric_terms
        )
        for name in self.columns.categorical:
            position = self._position(name, F.col("category_index"))
            term = F.concat(F.lit(f"{name}="), "category")
            terms = terms.union(self.vocabulary.categories(name).select(position, term))
        return terms.dropna()

    def save(self, path: str) -> None:
        """Save the encoder to `path`, which must not already contain one."""
        categorical = list(self.columns.categorical)
        numeric = list(self.columns.numeric)
        sizes = [self.vocabulary.sizes[name] for name in categorical]
        layout = [(categorical, numeric, sizes, self.baseline)]
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        create_literal_df(self.spark, _LAYOUT_SCHEMA, layout).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularEncoder":
        layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()
        sizes = dict(zip(layout.categorical, layout.sizes))
        vocabulary = Vocabulary(spark.read.parquet(f"{path}/vocabulary"), sizes)
        return cls(
            FeatureColumns(layout.categorical, layout.numeric),
            vocabulary,
            layout.baseline,
        )

    def _position(self, column: str, category_index: Column) -> Column:
        """Return a category's position in the feature vector, or null for the baseline."""
        span = self.spans[column]
        position = category_index + span.start - int(self.baseline == "commonest")
        return F.when(position.between(span.start, span.stop - 1), position)

    def _dense(self, active_positions: dict[str, Column]) -> Column:
        values = [
            active_positions[name].eqNullSafe(i)
            for name in active_positions
            for i in self.spans[name]
        ]
        values += map(_finite_or_zero, self.columns.numeric)
        return array_to_vector(F.array(*(value.cast("double") for value in values)))

    def _sparse(self, active_positions: dict[str, Column]) -> Column:
        numeric = self.columns.numeric
        one_hot_positions = F.array_compact(F.array(*active_positions.values()))
        positions = F.concat(
            one_hot_positions, F.lit([self.spans[name].start for name in numeric])
        )
        numeric_values = F.array(*map(_finite_or_zero, numeric))
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(one_hot_positions)), numeric_values
        )
        return sparse_vector(self.size, positions, values)


def _finite_or_zero(column: str) -> Column:
    return F.when(is_finite(F.col(column)), F.col(column).cast("double")).otherwise(0.0)
