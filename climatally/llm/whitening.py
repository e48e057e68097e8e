"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

The first pass sums the vectors. The second centres them on the mean before computing the scatter
matrix, so a large common offset causes no precision loss; each task emits a single partial matrix.
`compute_eigenpairs` decomposes the aggregated matrix, whose size depends only on the number of
dimensions. Applying the transform requires no shuffle.

Edge cases: vectors that are null or empty, or contain a null, NaN or infinity, are excluded from
the fit and the output. So are vectors that do not have the most common length, with ties going to
the longer length. Duplicate rows all count. Zero-variance directions are dropped, so identical
vectors yield no components, and equal variances yield an arbitrary but deterministic basis. Empty
input returns no rows. Other columns may have any name; an existing output column is overwritten.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    desc,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)
from pyspark.sql.types import IntegralType

from climatally.llm.eigenpairs import compute_eigenpairs
from climatally.llm.tasks import Batches, map_batches, prepare_workers

# This bounds the scatter matrix and the broadcast projection to 32 MB each.
MAX_DIMENSIONS = 2048

# Relative tolerance: a result below this fraction of its inputs may be rounding error.
_RESOLUTION = 2.0**-40
_MAX_DECIMAL_PRECISION = 38
_WIDE = f"decimal({_MAX_DECIMAL_PRECISION}, 0)"
_WIDE_IN_ARROW = pa.decimal128(_MAX_DECIMAL_PRECISION)


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on `count` vectors. `sums` is exact for integer input.

    The rows of `components` are unit eigenvectors of the covariance, by descending `variances`.
    """

    count: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        centred = vectors - _mean(self.sums, self.count)
        return centred @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sum of (count * x - sum)^2 for each integer vector, as a Python integer.

        Expanding the square around the floor of the mean keeps element-wise arithmetic within 64
        bits, except for extreme values. Only three terms per row then need arbitrary precision.
        """
        mean_floors, remainders = np.array(
            [divmod(total, self.count) for total in self.sums], object
        ).T
        extremes = (
            int(vectors.min(initial=mean_floors[0])),
            int(vectors.max(initial=mean_floors[0])),
        )
        max_delta = max(np.abs(extreme - mean_floors).max() for extreme in extremes)
        dtype = (
            np.int64
            if len(mean_floors) * max_delta * max(max_delta, self.count) < 2**63
            else object
        )
        deltas = vectors.astype(dtype) - mean_floors.astype(dtype)
        squares = (deltas * deltas).sum(axis=1).astype(object)
        cross_terms = (deltas @ remainders.astype(dtype)).astype(object)
        return (
            self.count * (self.count * squares - 2 * cross_terms)
            + remainders @ remainders
        )


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top `n_components` (all by default) on the valid vectors in `column`."""
    count, sums = _sums(df, column)
    mean = _mean(sums, count)
    scatter = _centred_scatter_matrix(df, column, mean)
    noise_floor = _RESOLUTION * scatter.diagonal() + count * (_RESOLUTION * mean) ** 2
    eigenvalues, eigenvectors = compute_eigenpairs(scatter, noise_floor)
    variances = eigenvalues[:n_components] / count
    total_variance = scatter.trace() / max(count, 1)
    return WhiteningModel(
        count, sums, eigenvectors[:n_components], variances, float(total_variance)
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    into: str = "whitened",
) -> DataFrame:
    """Filter to rows with a valid vector and add the whitened vector as the column `into`."""
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    n_dims = len(model.sums)

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        whitened = broadcast_model.value.apply(_to_matrix(vectors, n_dims))
        offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.ListArray.from_arrays(offsets, whitened.ravel())

    return (
        _filter_valid_vectors(df, column)
        .filter(size(column) == n_dims)
        .withColumn(into, whiten_udf(column))
    )


def exact_squared_deviation(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> Column:
    """Return the squared distance from the mean times count^2, or null if it exceeds 38 digits.

    Requires integer vectors, and `df` must contain only rows that pass the filter in `whiten`.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    n_dims = len(model.sums)

    @arrow_udf(_WIDE)
    def deviation_udf(vectors: pa.Array) -> pa.Array:
        deviations = broadcast_model.value.deviations(
            _to_matrix(vectors, n_dims, pa.int64())
        )
        return pa.array(
            np.where(
                deviations < 10**_MAX_DECIMAL_PRECISION, deviations, None
            ).tolist(),
            _WIDE_IN_ARROW,
        )

    return deviation_udf(column)


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the empirical covariance and the identity."""
    count, sums = _sums(df, column)
    covariance = _centred_scatter_matrix(df, column, _mean(sums, count)) / count
    return float(np.abs(covariance - np.eye(len(sums))).max(initial=0))


def quantize_vector(column: str, steps: int, offset: int = 0) -> Column:
    """Quantize each element x to floor(steps * x) + offset, or null if that is not a valid long."""

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * steps
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    return transform(column, quantize)


def _filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    # A null element makes these predicates null, which also drops the row. Unlike higher-order
    # functions, they support codegen.
    elements = col(column).cast("array<double>")
    for non_finite in (np.nan, np.inf, -np.inf):
        df = df.filter(~array_contains(elements, non_finite))
    return df.filter(size(column) > 0)


def _sums(df: DataFrame, column: str) -> tuple[int, tuple[int | float, ...]]:
    """Return the count and element-wise sum of the valid vectors with the most common length."""
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)

    def compute_partial_sums(batches: Batches) -> Batches:
        counts, sums = Counter(), defaultdict(int)
        for batch in batches:
            lengths = batch[0].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                vectors = batch[0].filter(lengths == length)
                counts[length] += len(vectors)
                # Longer vectors are rejected or excluded, so their sums can be truncated.
                sums[length] += _sum_vectors(vectors, length, is_integral)[
                    :MAX_DIMENSIONS
                ]
        for length, count in counts.items():
            partial_sums = pa.array(
                sums[length].tolist(), _WIDE_IN_ARROW if is_integral else pa.float64()
            )
            positions = np.arange(len(partial_sums))
            group_columns = {
                "length": np.full_like(positions, length),
                "count": np.full_like(positions, count),
            }
            yield pa.record_batch(
                group_columns | {"pos": positions, "sum": partial_sums}
            )

    schema = (
        f"length long, count long, pos long, sum {_WIDE if is_integral else 'double'}"
    )
    sums_by_position = (
        map_batches(
            _filter_valid_vectors(df, column).select(column),
            compute_partial_sums,
            schema,
        )
        .groupBy("length", "pos")
        .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
    )
    ordered_sums = sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums")
    sums_by_length = sums_by_position.groupBy("length", "count").agg(ordered_sums)
    most_common = sums_by_length.orderBy(desc("count"), desc("length")).first()
    if not most_common:
        return 0, ()
    if most_common.length > MAX_DIMENSIONS:
        raise ValueError(
            f"{most_common.length} dimensions are more than {MAX_DIMENSIONS}"
        )
    return most_common["count"], tuple(
        map(int if is_integral else float, most_common.sums)
    )


def _sum_vectors(vectors: pa.Array, n_dims: int, is_integral: bool) -> np.ndarray:
    """Sum a batch of vectors. Integers are split into 32-bit halves to avoid overflow."""
    if not is_integral:
        return _to_matrix(vectors, n_dims).sum(axis=0)
    matrix = _to_matrix(vectors, n_dims, pa.int64())
    high, low = (
        half.sum(axis=0).astype(object) for half in (matrix >> 32, matrix & 0xFFFFFFFF)
    )
    return (high << 32) + low


def _mean(sums: tuple[int | float, ...], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _centred_scatter_matrix(df: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    n_dims = len(mean)

    def compute_partial_scatter(batches: Batches) -> Batches:
        scatter = np.zeros((n_dims, n_dims))
        for batch in batches:
            centred = _to_matrix(batch[0], n_dims) - mean
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.take(flat_indices)}
        )

    vectors = (
        _filter_valid_vectors(df, column).filter(size(column) == n_dims).select(column)
    )
    products = map_batches(
        vectors, compute_partial_scatter, "cell long, product double"
    )
    flat_indices, sums = products.groupBy("cell").sum("product").toArrow().columns
    upper = np.zeros((n_dims, n_dims))
    upper.put(flat_indices.to_numpy(), sums.to_numpy())
    return upper + np.triu(upper, 1).T


def _to_matrix(
    vectors: pa.Array, n_dims: int, element_type: pa.DataType = pa.float64()
) -> np.ndarray:
    elements = vectors.flatten().cast(element_type, safe=False)
    return elements.to_numpy().reshape(len(vectors), n_dims)
