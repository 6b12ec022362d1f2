"""Exact vector searches against plain versions, on small vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctscope.llm import integer_vectors
from acctscope.llm.hard_negatives import MultiIndex, codebook, hard_negatives
from acctscope.llm.top_products import top_products, within_reach

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, block int"
ODD = [None, [], [1.0, None, 0.0, 0.5], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [0.0] * 4, [0.5, 0.5]]


def vectors_of(spark, count, seed, spread=1.0):
    """Vectors made up for the test: clusters of several lengths, a third of them copies, and odd ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 4))
    made = (centres[draw.integers(0, 6, count)] + spread * draw.normal(size=(count, 4))) * draw.choice([0.2, 1, 3], (count, 1))
    made[: count // 3] = made[0]
    rows = [(n, [float(x) for x in np.float32(own)], int(draw.integers(0, 3))) for n, own in enumerate(made)]
    rows += [(count + n, own, 1) for n, own in enumerate(ODD * 3)]
    rows += [(2 * count, rows[5][1], None), (None, rows[5][1], 1), rows[7], rows[7]]
    return spark.createDataFrame([(*row, "clash", 0) for row in rows], SCHEMA).repartition(3), rows


def usable(rows, scale, labelled):
    """Each key's integer vector and label, without the rows that take no part."""
    good = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return {key: (np.floor(scale * np.array(v, float)).astype(int), label) for key, v, label in rows if key is not None and good(v) and (label is not None or not labelled)}


def ranked(held, key):
    """All others with as many components, best first."""
    own = held[key][0]
    scores = [(-int(own @ v), other) for other, (v, _) in held.items() if other != key and len(v) == len(own)]
    return [(other, -score) for score, other in sorted(scores)]


@pytest.fixture(params=[16_384, 16])
def block_size(request, monkeypatch):
    monkeypatch.setattr(integer_vectors, "BLOCK", request.param)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_top_products_match_a_full_ranking(spark, block_size, spread):
    vectors, rows = vectors_of(spark, 150, 3, spread)
    held = usable(rows, 64, False)
    found = {}
    for row in top_products(vectors, F.col("vec_id") % 4 == 0, k=6).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    expected = {key: [(n + 1, *own) for n, own in enumerate(ranked(held, key)[:6])] for key in held if key % 4 == 0}
    assert {key: sorted(own) for key, own in found.items()} == {key: own for key, own in expected.items() if own}


def test_hard_negatives_match_a_full_ranking(spark, block_size):
    vectors, rows = vectors_of(spark, 150, 4)
    held = usable(rows, 256, True)
    expected = set()
    for key in (key for key in held if key % 10 == 0):
        others = ranked(held, key)
        label = held[key][1]
        for positive, high in [own for own in others if held[own[0]][1] == label][:3]:
            near = [own for own in others if held[own[0]][1] != label and 80 * high <= 100 * own[1] <= 100 * high]
            expected.update((key, positive, n + 1, other, high, score) for n, (other, score) in enumerate(near[:4]))
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_searches_of_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert top_products(vectors, F.lit(True)).collect() == []
    assert hard_negatives(vectors, F.lit(True)).collect() == []


def test_coordinates_never_exclude_a_near_vector():
    draw = np.random.default_rng(5)
    units = draw.normal(size=(3000, 5))
    units /= np.linalg.norm(units, axis=1)[:, None]
    pruned = 0
    for query in units[:50]:
        inside = within_reach(query, units, 0.9)
        assert inside[units @ query >= 0.9].all()
        pruned += (~inside).sum()
    assert pruned > 50 * 1500


def test_the_heap_visits_cells_by_falling_bound_and_stops():
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(8, 6)) * 40
    points = (centres[draw.integers(0, 8, 800)] + draw.normal(size=(800, 6))).astype(int)
    index = MultiIndex([codebook(half, 8) for half in MultiIndex([]).halves(points)])
    (first, near), (second, close) = index.cells(points)
    for n, cell in enumerate(zip(first.tolist(), second.tolist(), strict=True)):
        index.blocks.setdefault(cell, [len(index.blocks)])
        index.radii[0][cell[0]] = max(index.radii[0][cell[0]], near[n])
        index.radii[1][cell[1]] = max(index.radii[1][cell[1]], close[n])
    place = np.array([index.blocks[cell][0] for cell in zip(first.tolist(), second.tolist(), strict=True)])
    scores = points @ points[0]
    least = np.sort(scores)[-20]
    visited = index.visited(points[:1], np.array([least]), 10**6)[0]
    assert set(place[scores >= least]) <= set(visited)
    assert len(visited) < len(index.blocks)
