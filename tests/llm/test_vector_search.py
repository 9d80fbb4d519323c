import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from relval.llm import vector_search
from relval.llm.hilbert import hilbert_keys
from relval.llm.vector_search import nearest_neighbours
from tests.builders import frame
from tests.llm.corpus import with_colliding_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    """Check all ranks and scores, then return recall@10 against an exact search."""
    hits = 0
    assert {row.query_id for row in neighbours} == set(query_ids)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            distances[[row.vec_id for row in rows]], rel=1e-12
        )
        distances[query_id] = np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_low_rank_vectors_reach_high_recall_with_narrow_windows(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 32 * 100)
    monkeypatch.setattr(vector_search, "PACK_QUERIES", 4)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))
    # A third of the rows are duplicates of one vector.
    vectors[::3] = vectors[0]
    embeddings = frame(spark, VECTOR_SCHEMA, enumerate(vectors))
    neighbours = nearest_neighbours(
        embeddings, F.col("vec_id") % 10 == 0, probes=64
    ).collect()
    recall = compute_recall(neighbours, vectors, range(0, 6000, 10))
    assert recall > 0.93
    assert neighbours[0].window < 100 and neighbours[0].probe_recall == pytest.approx(
        recall, abs=0.03
    )


def test_searches_and_reports_recall_separately_per_dimensionality(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    rows = [*enumerate(vectors), (1000, [1, 0, 0]), (1001, [1, 0, 2]), (1002, [5])]
    neighbours = nearest_neighbours(
        frame(spark, VECTOR_SCHEMA, rows), F.col("vec_id") % 20 == 0, probes=30
    ).collect()
    assert [row[:4] for row in neighbours if row.query_id == 1000] == [
        (1000, 1, 1001, 2)
    ]
    # All 30 remaining queries are held-out probes, so probe recall equals the actual recall.
    neighbours_8d = [row for row in neighbours if row.query_id != 1000]
    assert neighbours_8d[0].probe_recall == pytest.approx(
        compute_recall(neighbours_8d, vectors, range(0, 600, 20))
    )
    assert neighbours_8d[0].probe_recall >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (0, [9, 9]),
        (3, [1, 1]),
        (2, [1, -1]),
        (4, [1, 0]),
        (None, [1, 0]),
    ]
    rows += enumerate(
        [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf], [1, 0, 0]], 10
    )
    neighbours = nearest_neighbours(
        with_colliding_columns(frame(spark, VECTOR_SCHEMA, rows)),
        F.col("vec_id") % 5 == 0,
    )
    assert collect_sorted_rows(neighbours, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 4, 0),
        (0, 2, 2, 1),
        (0, 3, 3, 1),
    ]


def test_single_vector_has_no_neighbours(spark):
    assert nearest_neighbours(
        frame(spark, VECTOR_SCHEMA, [(0, [1.0])]), F.lit(True)
    ).isEmpty()
