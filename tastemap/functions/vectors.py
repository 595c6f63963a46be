"""Column expressions for MLlib vectors and numeric arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.functions.numbers import is_finite

# Round cosine similarities so that floating-point error cannot break ties between parallel vectors.
COSINE_DECIMALS = 12


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector with `values` at the strictly ascending `indices`.

    Spark SQL has no sparse vector constructor, so an Arrow UDF wraps the arrays without copying.
    """

    @F.arrow_udf(VectorUDT())
    def as_sparse_vector(indices: pa.Array, values: pa.Array) -> pa.Array:
        return _build_sparse_struct(size, indices, values)

    return as_sparse_vector(indices.cast("array<int>"), values.cast("array<double>"))


def one_hot_vector(index: Column, size: int) -> Column:
    """Build a sparse vector with 1.0 at `index`."""

    @F.arrow_udf(VectorUDT())
    def as_one_hot_vector(indices: pa.Array) -> pa.Array:
        to_singletons = partial(pa.ListArray.from_arrays, np.arange(len(indices) + 1))
        return _build_sparse_struct(
            size, to_singletons(indices), to_singletons(np.ones(len(indices)))
        )

    return as_one_hot_vector(index.cast("int"))


def indices_to_vector(indices: Column, size: int) -> Column:
    """Build a sparse multi-hot vector from `indices`, which may be unsorted or have duplicates."""
    distinct = F.sort_array(F.array_distinct(indices))
    return sparse_vector(size, distinct, F.array_repeat(F.lit(1.0), F.size(distinct)))


def scalar_to_vector(number: Column) -> Column:
    """Wrap a scalar in a dense vector of size 1, preserving nulls."""
    return F.when(number.isNotNull(), array_to_vector(F.array(number.cast("double"))))


def sparse_size(vector: Column) -> Column:
    """Return the dimension of a sparse vector."""
    return F.unwrap_udt(vector)["size"]


def sparse_indexes(vector: Column) -> Column:
    """Return the active indices of a sparse vector without densifying it."""
    return F.unwrap_udt(vector)["indices"]


def vector_to_text(numbers: Column) -> Column:
    """Format a numeric array as a comma-separated string at full precision, without brackets."""
    return F.array_join(numbers.cast("array<double>").cast("array<string>"), ",")


def text_to_vector(text: Column) -> Column:
    """Parse `vector_to_text` output into an array of doubles."""
    return F.split(text, ",").cast("array<double>")


def is_finite_vector(numbers: Column) -> Column:
    """Check that an array is non-empty and contains only finite, non-null numbers."""
    return (F.size(numbers) > 0) & F.forall(numbers, is_finite)


def has_direction(numbers: Column) -> Column:
    """Check that an array is a finite, nonzero vector, so that cosine similarity is defined."""
    return is_finite_vector(numbers) & F.exists(numbers, lambda number: number != 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(numbers: Column) -> Column:
    """Compute the L2 norm of an array."""
    return F.sqrt(dot(numbers, numbers))


def unit_vector(numbers: Column) -> Column:
    """L2-normalize an array, which preserves its cosine similarities.

    The array is first scaled by its maximum absolute value to avoid overflow and underflow when
    squaring.
    """

    def divide(values: Column, divisor: Column) -> Column:
        divisors = F.array_repeat(divisor.cast("double"), F.size(values))
        return F.zip_with(values, divisors, lambda a, b: F.try_divide(a, b))

    scaled = divide(numbers, F.greatest(F.array_max(numbers), -F.array_min(numbers)))
    # Bind `scaled` to a lambda variable so that it is evaluated only once.
    return F.transform(F.array(scaled), lambda values: divide(values, norm(values)))[0]


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two equal-length arrays; null if either is a zero vector."""
    return F.round(dot(unit_vector(left), unit_vector(right)), COSINE_DECIMALS)


def mean_vector(numbers: Column, size: int, weight: Column | None = None) -> Column:
    """Aggregate arrays of length `size` to their element-wise mean, with map-side aggregation."""
    elements = [F.get(numbers, i) for i in range(size)]
    if weight is None:
        return F.array(*map(F.avg, elements))
    return F.array(
        *(F.try_divide(F.sum(element * weight), F.sum(weight)) for element in elements)
    )


def _build_sparse_struct(size: int, indices: pa.Array, values: pa.Array) -> pa.Array:
    """Build the struct array that backs `VectorUDT`, where type 0 means sparse."""
    type_codes = np.zeros(len(indices), np.int8)
    sizes = np.full(len(indices), size, np.int32)
    return pa.StructArray.from_arrays(
        [type_codes, sizes, indices, values], VectorUDT.sqlType().names
    )
