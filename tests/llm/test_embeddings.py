"""Test embedding links against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from siftwell.llm import embeddings
from siftwell.llm.embeddings import link_embeddings
from tests.helpers import NAN, assert_rows_equal, table
from tests.llm.corpora import smallest_reachable, with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(
            spark, "vec_id bigint, embedding array<double>, label int", rows
        ).repartition(3)
    )


@pytest.fixture(scope="module")
def cloud():
    """Rows and adjacency matrix for pairs around the threshold, a cluster of a third of the rows, and exact duplicates."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 12))
    matrix = np.concatenate([centres, centres, np.repeat(centres[:1], 300, axis=0)])
    matrix += 0.13 * rng.normal(size=matrix.shape)
    matrix = rng.permutation(np.concatenate([matrix, matrix[::20], 3 * matrix[::50]]))
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    return (
        list(zip(range(len(matrix)), matrix.tolist(), labels.tolist(), strict=True)),
        adjacency,
    )


def test_every_link_is_found_and_counted_once(spark, monkeypatch, cloud, either_plan):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 64)
    rows, adjacency = cloud
    components = smallest_reachable(
        range(len(rows)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in range(len(rows))
    ]
    assert_rows_equal(
        link_embeddings(create_vectors_df(spark, rows), within="label"), expected
    )


def test_quarter_reach_has_high_recall(spark, cloud):
    rows, adjacency = cloud
    actual = (
        link_embeddings(create_vectors_df(spark, rows), within="label", reach=0.25)
        .orderBy("vec_id")
        .toPandas()
        .n_links
    )
    expected = adjacency.sum(axis=1)
    is_low_degree = adjacency.sum(axis=1) < 5
    assert (actual <= expected).all() and actual[
        is_low_degree
    ].sum() >= 0.95 * expected[is_low_degree].sum()


def test_default_reach_finds_high_dimensional_pairs_just_above_threshold(spark):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(7).normal(size=(2000, 128, 2))
    ).Q.transpose(2, 0, 1)
    matrix = np.concatenate([base, 0.9801 * base + np.sqrt(1 - 0.9801**2) * orthogonal])
    result = link_embeddings(
        create_vectors_df(
            spark, [(i, vector, None) for i, vector in enumerate(matrix.tolist())]
        )
    )
    assert_rows_equal(result, [(i, 1, i % 2000, i < 2000) for i in range(4000)])


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    valid_rows = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, -0.0], 1),
        (31, [1e-300, -0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
    ]
    assert_rows_equal(
        link_embeddings(create_vectors_df(spark, rows + valid_rows), within="label"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_vectors_df(spark, [])).count() == 0
