"""Found neighbours against all distances."""

import numpy as np

from retail_spark.llm.neighbours import nearest_neighbours


def test_recall_against_all_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    points = (centres[rng.integers(0, 12, 6000)] + 0.4 * rng.normal(size=(6000, 32))).astype(np.float32)
    points[1000:2500] = points[7]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(points)]
    odd = [(9000, None, 1), (9001, [0.0] * 32, 1), (9002, [float("nan")] * 32, 1), (9003, [None] * 32, 1), (9004, [1.0, 2.0], 1), (100, points[100].tolist(), 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int").repartition(6)
    found = nearest_neighbours(frame, frame.where("vec_id % 100 = 0 or vec_id > 9000")).collect()
    results = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        results.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert results.keys() == set(range(0, 6000, 100))
    right = 0
    for query, own in results.items():
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(6000), far))[:10].tolist()
        right += len(set(best) & {i for i, _ in own})
        assert len(own) == 10 and all(abs(far[i] - d) < 1e-9 for i, d in own)
        if 1000 <= query < 2500:
            assert [i for i, _ in own] == best
    assert right >= 0.95 * 10 * len(results)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, frame.where("vec_id = 1")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in rows) == [(1, 1, 3, 0.0), (1, 2, 2, 1.0)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_ties_go_to_smaller_ids_and_large_values_count(spark):
    corners = [(i + 1, [float(i % 2 or -1) if j == i // 2 else 0.0 for j in range(15)]) for i in reversed(range(28))]
    for size in (1.0, 1e20):
        rows = [(i, [size * x for x in v]) for i, v in [*corners, (100, [0.0] * 14 + [1.0])]]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = nearest_neighbours(frame, frame.where("vec_id = 100")).orderBy("rank").collect()
        assert [r.vec_id for r in found] == list(range(1, 11))
        assert all(abs(r.score / size - 2**0.5) < 1e-9 for r in found)
    far = spark.createDataFrame([(i, [1e20 * i, 1.0]) for i in range(7)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest_neighbours(far, far.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3, 4, 5, 6]
