"""Nearest neighbours and hard negatives against brute force, with odd vectors."""

import numpy as np
import pytest

from shoplens.llm.best_pairs import best_pairs
from shoplens.llm.hard_negatives import _open_pairs, _summary, hard_negatives
from shoplens.llm.nearest import Forest, nearest_neighbours
from shoplens.sources.workspace import Workspace

ODD = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]


def clustered(count, seed):
    """Vectors of different lengths around a few centres; a third of them are equal."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((20, 16))
    vectors = centres[draw.integers(20, size=count)] + 0.4 * draw.standard_normal((count, 16))
    vectors[::3] = centres[0]
    return vectors * draw.choice([1.0, 2.0], size=(count, 1))


def test_nearest_finds_most_true_neighbours(spark, tmp_path):
    vectors = clustered(3000, 1)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += rows[:5] + [(5000 + i, v, None) for i, v in enumerate(ODD)] + [(None, rows[0][1], None)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, score string")
    queries = table.where("id % 20 = 0")
    forest = Forest(trees=8, bits=10, page_rows=200)
    found = nearest_neighbours(table, queries, 10, Workspace(spark, "test"), forest).toPandas()
    assert found["query_id"].nunique() == 150 and (found.groupby("query_id").size() == 10).all()
    assert not found.duplicated(["query_id", "id"]).any() and (found["query_id"] != found["id"]).all()
    near = 0
    for query, some in found.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query]
        assert np.allclose(some["score"], scores[some["id"]], rtol=1e-12)
        order = sorted(zip(-some["score"], some["id"]))
        assert [i for _, i in order] == some["id"].tolist() and some["rank"].tolist() == list(range(1, 11))
        scores[query] = -np.inf
        near += (some["score"] >= np.sort(scores)[-10] - 1e-9).sum()
    assert near >= 0.9 * len(found)


def test_nearest_of_few_rows(spark):
    work = Workspace(spark, "test")
    rows = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [2.0, 0.0])], "id string, vector array<float>")
    found = nearest_neighbours(rows, rows.where("id = 'a'"), 5, work).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [("a", 1, "b", 2.0), ("a", 2, "c", 2.0)]
    assert nearest_neighbours(rows, rows.limit(0), 5, work).count() == 0
    assert nearest_neighbours(rows.limit(0), rows, 5, work).columns == ["query_id", "rank", "id", "score"]


@pytest.mark.parametrize("block", [1000, 7])
def test_hard_negatives_equal_brute_force(spark, block):
    vectors = np.floor(8 * clustered(900, 2)).astype(int)
    labels = np.random.default_rng(3).integers(4, size=900)
    rows = [(i, int(labels[i]), vectors[i].tolist(), 0) for i in range(900)]
    odd = [(2000 + i, 1, v, 0) for i, v in enumerate([None, [], [1, None] * 8, [1, 2, 3]])]
    table = spark.createDataFrame(rows + rows[:9] + odd + [(3000, None, rows[1][2], 0), (None, 1, rows[1][2], 0)],
                                  "id long, label int, vector array<long>, rank int")
    found = hard_negatives(table, table.where("id % 50 = 0"), Workspace(spark, "test"), block=block).collect()
    expected = set()
    for anchor in range(0, 900, 50):
        scores = vectors @ vectors[anchor]
        best = np.lexsort((np.arange(900), -scores))
        for positive in [i for i in best if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in best if labels[i] != labels[anchor]
                    and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(fits[:5], 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "id long, label int, vector array<double>")
    assert hard_negatives(rows, rows.limit(0), Workspace(spark, "test")).count() == 0
    assert hard_negatives(rows.limit(0), rows, Workspace(spark, "test")).count() == 0


def test_segment_bounds_rule_out_most_pairs_and_no_good_one():
    """Components that change slowly along the vector are settled by few segments."""
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((400, 4)).repeat(16, axis=1) + 0.1 * draw.standard_normal((400, 64))
    scores = vectors[:50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    summaries = [_summary(vectors, length) for length in (16, 4)]
    search, row = _open_pairs(np.ones(scores.shape, bool), np.arange(50), summaries, summaries, least,
                              np.full(50, np.inf))
    left = np.zeros(scores.shape, bool)
    left[search, row] = True
    assert left[scores >= least[:, None]].all() and left.mean() < 0.1


def test_best_pairs_breaks_ties_by_id_and_drops_copies():
    group, score, ids = (np.array(x) for x in ([1, 0, 1, 1, 1, 0], [2.0, 1.0, 2.0, 2.0, 3.0, 1.0], [9, 4, 7, 7, 8, 3]))
    best = best_pairs(group, score, ids, 2)
    assert list(zip(group[best], ids[best])) == [(0, 3), (0, 4), (1, 8), (1, 7)]
    assert len(best_pairs(group[:0], score[:0], ids[:0], 2)) == 0
