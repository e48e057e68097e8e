"""Tests for whitening against NumPy's eigensolver and exact integer arithmetic."""

import math

import numpy as np
import pytest

from climatally.llm.corpus import read_corpus_table
from climatally.llm.eigenpairs import compute_eigenpairs, pivoted_cholesky
from climatally.llm.jobs import compute_whitened_embeddings
from climatally.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns, write_tables

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [math.nan] * 3,
    [0.0, -math.inf, 0.0],
    [1.0],
    [1.0] * 9,
]


def make_embeddings_df(spark, vectors):
    return make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))


@pytest.mark.parametrize(
    "dimensions, rank", [(1, 1), (2, 2), (7, 7), (64, 64), (30, 5)]
)
def test_eigenpairs_match_numpy(dimensions, rank):
    factor = np.random.default_rng(dimensions).normal(size=(dimensions, rank))
    scatter = factor @ factor.T
    cholesky_factor = pivoted_cholesky(scatter, 1e-12 * scatter.diagonal())
    assert np.allclose(cholesky_factor.T @ cholesky_factor, scatter, rtol=0, atol=1e-12)
    assert (cholesky_factor == 0).sum(axis=1).tolist() == list(range(rank))

    eigenvalues, eigenvectors = compute_eigenpairs(scatter, 1e-12 * scatter.diagonal())
    assert np.allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=0, atol=1e-11
    )
    assert np.allclose(eigenvectors @ eigenvectors.T, np.eye(rank), rtol=0, atol=1e-14)
    assert np.allclose(
        eigenvectors @ scatter, eigenvalues[:, None] * eigenvectors, rtol=0, atol=1e-11
    )


def test_tiny_eigenvalues_retain_relative_precision():
    scales = 10.0 ** np.array([-12, 0, -6])
    correlations = np.eye(3) / 2 + 0.5
    eigenvalues, _ = compute_eigenpairs(
        np.outer(scales, scales) * correlations, np.zeros(3)
    )
    assert np.allclose(
        eigenvalues, [1, 3 / 4 * 1e-12, 2 / 3 * 1e-24], rtol=1e-11, atol=0
    )


def test_repeated_eigenvalues_have_orthogonal_eigenvectors():
    eigenvalues, eigenvectors = compute_eigenpairs(np.eye(4) + 1, np.zeros(4))
    assert np.allclose(eigenvalues, [5, 1, 1, 1]) and np.allclose(
        eigenvectors @ eigenvectors.T, np.eye(4)
    )


def test_whitening_handles_large_offset_and_rank_deficiency(spark):
    independent = np.random.default_rng(1).integers(-50, 50, size=(200, 2)) / 8
    vectors = np.column_stack(
        [independent + 1e9, independent.sum(axis=1), np.full(200, 0.1)]
    ).tolist()
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors + INVALID_VECTORS)
    ).repartition(3)
    model = fit_whitening(df)
    whitened_df = whiten(df, model, into="value")
    assert (model.count, len(model.variances)) == (200, 2)
    assert (
        model.explained.sum() == pytest.approx(1)
        and identity_error(whitened_df, "value") < 1e-9
    )
    assert_same_rows(whitened_df.drop("value"), df.filter("vec_id < 200").drop("value"))
    assert identity_error(df, "embedding") > 10


def expected_rows(vectors):
    points = [
        [math.floor(1024 * entry) + 100_000 for entry in vector]
        for _, vector in vectors
    ]
    n = len(points)
    sums = [sum(column) for column in zip(*points)]
    centred = np.array(points) - np.array(sums) / n
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / n)
    for component_number, (eigenvalue, component) in enumerate(
        list(zip(eigenvalues, components.T))[::-1][:8], 1
    ):
        component = component * np.sign(component[np.abs(component).argmax()])
        whitened = (centred @ component / math.sqrt(eigenvalue)).tolist()
        for (vec_id, _), point, score in zip(vectors, points, whitened):
            deviation = sum((n * x - total) ** 2 for x, total in zip(point, sums))
            yield vec_id, component_number, n, deviation, score, float(
                eigenvalue / eigenvalues.sum()
            ), 0.0, deviation


def test_job_matches_brute_force_reference(spark, sample):
    vectors = (
        read_corpus_table(spark, sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result = compute_whitened_embeddings(spark, sample)
    assert_same_rows(result, expected_rows(vectors))
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double,wide_deviation:decimal(38,0)>"
    )


def test_job_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_rows = list(enumerate(np.random.default_rng(2).normal(size=(20, 3)).tolist()))
    valid_rows += [valid_rows[0], (None, [-1e-9, 0.0, 0.5])]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        valid_rows + [(99, vector) for vector in [*INVALID_VECTORS, [1e30, 0.0, 0.0]]],
    )
    data_dir = write_tables(tmp_path, embeddings=with_conflicting_columns(df))
    assert_same_rows(
        compute_whitened_embeddings(spark, data_dir), expected_rows(valid_rows)
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, embeddings=make_embeddings_df(spark, [[-1e12], [0.0], [1e12]])
    )
    result = compute_whitened_embeddings(spark, data_dir).select(
        "deviation", "whitened"
    )
    assert_same_rows(result, [(None, -(1.5**0.5)), (0, 0.0), (None, 1.5**0.5)])


@pytest.mark.parametrize("far, wide", [(1e12, (3 * 1024 * 10**12) ** 2), (8e15, None)])
def test_wide_deviation_is_exact_up_to_38_digits(spark, tmp_path, far, wide):
    data_dir = write_tables(
        tmp_path, embeddings=make_embeddings_df(spark, [[-far], [0.0], [far]])
    )
    result = compute_whitened_embeddings(spark, data_dir).select(
        "vec_id", "wide_deviation"
    )
    assert dict(result.collect()) == {0: wide, 1: 0, 2: wide}


@pytest.mark.parametrize("count", [1, 7, 10**11 + 3])
@pytest.mark.parametrize("reach", [1, 2000, 2**30, 2**31, 2**63 - 1])
def test_deviations_match_python_integers_for_any_count_and_magnitude(count, reach):
    vectors = np.random.default_rng(3).integers(
        -reach, reach, size=(20, 5), endpoint=True
    )
    sums = tuple(entry * count - count // 3 for entry in np.abs(vectors[0]).tolist())
    model = WhiteningModel(count, sums, np.eye(5), np.ones(5), 5.0)
    expected = [
        sum((count * x - s) ** 2 for x, s in zip(row, sums)) for row in vectors.tolist()
    ]
    assert model.deviations(vectors).tolist() == expected


def test_integer_sums_are_exact_beyond_64_bits(spark):
    vectors = [[2**63 - 1 - n, -(2**63) + n * n] for n in range(50)]
    df = make_df(
        spark,
        "vec_id long, embedding array<long>",
        enumerate([*vectors, [1], [1, None]]),
    )
    model = fit_whitening(df.repartition(3))
    assert (model.count, model.sums) == (50, tuple(map(sum, zip(*vectors))))


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.2]] * 3])
def test_zero_variance_input_produces_no_rows(spark, tmp_path, vectors):
    data_dir = write_tables(tmp_path, embeddings=make_embeddings_df(spark, vectors))
    assert compute_whitened_embeddings(spark, data_dir).collect() == []
