"""Category vocabularies, indexed from 0 by descending frequency with ties in code point order.

A vocabulary is a lookup table applied with a join, so it supports any cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import indices_to_vector
from tastemap.operators.groups import lookup_join
from tastemap.operators.ordered import with_window_columns
from tastemap.scratch import materialize_with_metrics


@dataclass(frozen=True)
class Vocabulary:
    """A category-to-index mapping for a set of columns.

    `table` has the schema `(column_name, category, cnt, category_index)`, and `sizes` maps each
    column to its cardinality.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Index the distinct non-null values of each of `columns` in one pass over `df`."""
        counts, sizes = materialize_with_metrics(
            unpivot_categories(df, [], columns)
            .groupBy("column_name", "category")
            .agg(F.count("*").alias("cnt")),
            *(F.count(F.when(F.col("column_name") == name, 1)) for name in columns),
        )
        frequency_order = [-F.col("cnt"), F.col("category")]
        ranked = with_window_columns(
            counts,
            ["column_name"],
            frequency_order,
            running={"rank": F.lit(1)},
            row_count=sum(sizes),
        )
        table = ranked.withColumn(
            "category_index", (F.col("rank") - 1).cast("int")
        ).drop("rank")
        return cls(table, dict(zip(columns, sizes)))

    def categories(self, column: str) -> DataFrame:
        """Return the `(category, cnt, category_index)` rows for `column`."""
        return self.table.filter(F.col("column_name") == column).drop("column_name")

    def index(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the category index of `input_col` as `output_col`; null for null or unseen values."""
        index_lookup = self.categories(input_col).select(
            F.col("category").alias("_category"),
            F.col("category_index").alias(output_col),
        )
        keyed_df = df.withColumn("_category", F.col(input_col).cast("string"))
        return lookup_join(keyed_df, index_lookup, "_category", "left").drop(
            "_category"
        )

    def one_hot(
        self, df: DataFrame, output_cols: Mapping[str, str], drop_last: bool = True
    ) -> DataFrame:
        """Add sparse one-hot vectors; `output_cols` maps input columns to output column names.

        Null and unseen values are encoded as all zeros, as is the rarest category if `drop_last`.
        """
        for input_col, output_col in output_cols.items():
            size = max(self.sizes[input_col] - drop_last, 0)
            index = F.col(output_col)
            active_indices = F.array_compact(F.array(F.when(index < size, index)))
            df = self.index(df, input_col, output_col).withColumn(
                output_col, indices_to_vector(active_indices, size)
            )
        return df


def unpivot_categories(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into one `(*key_cols, column_name, category)` row per non-null value."""
    category_map = F.create_map(
        *(
            expr
            for name in columns
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    ).cast("map<string,string>")
    exploded = df.select(
        *key_cols, F.explode(category_map).alias("column_name", "category")
    )
    return exploded.filter(F.col("category").isNotNull())


def one_hot_encode_categories(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One-hot encode each non-null value in long format, dropping the last category.

    Returns `(*key_cols, column_name, category, category_index, vector_size, hot_index)`. The last
    category's vector is all zeros, so its `hot_index` is null.
    """
    vocabulary = Vocabulary.fit(df, columns)
    size_map = F.create_map(
        *(F.lit(item) for entry in vocabulary.sizes.items() for item in entry)
    )
    size = size_map[F.col("column_name")] - 1
    index = F.col("category_index")
    unpivoted = unpivot_categories(df, key_cols, columns)
    return lookup_join(unpivoted, vocabulary.table, ["column_name", "category"]).select(
        *unpivoted.columns,
        index,
        size.alias("vector_size"),
        F.when(index < size, index).alias("hot_index"),
    )
