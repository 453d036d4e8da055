import numpy as np

from marketlens.llm import nearest
from tests.llm.tables import write


def slow(rows, every=50, k=5):
    kept = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v) and len(v) == 20]
    result = {}
    for i, v in kept:
        if i % every == 0:
            scores = [(-float((v * w).sum() / (np.sqrt((w * w).sum()) * np.sqrt((v * v).sum()))), j) for j, w in kept if j != i]
            result[i] = [j for _, j in sorted(scores)[:k]]
    return result


def found(spark, folder):
    rows = sorted(nearest.nearest_embeddings(spark, folder).collect(), key=lambda r: (r.query_id, r["rank"]))
    result = {}
    for row in rows:
        result.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(result[row.query_id])
    return result


def test_recall_against_brute_force_with_odd_vectors_and_copies(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 20)).astype(np.float32)
    vectors[500:1500] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, []), (5100, [0.0] * 20), (5150, [None] * 20), (5200, [float("nan")] * 20), (5250, [1.0, 2.0]),
             (5300, [float("inf")] * 20)]
    expected, got = slow(rows), found(spark, write(spark, tmp_path, embeddings=rows))
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len(set(got[q]) & set(expected[q])) / 5 for q in expected]) >= 0.9
    copies = [q for q in expected if 500 <= q < 1500]
    assert all(got[q] == expected[q] for q in copies)  # ties go to the smallest ids


def test_few_vectors_give_all_candidates(spark, tmp_path):
    rows = [(0, [1.0] * 20), (1, [1.0] * 19 + [0.0]), (2, [-1.0] * 20)]
    assert found(spark, write(spark, tmp_path / "three", embeddings=rows)) == {0: [1, 2]}
    assert found(spark, write(spark, tmp_path / "one", embeddings=rows[:1])) == {}
    assert found(spark, write(spark, tmp_path / "none", embeddings=[])) == {}


def test_rows_that_share_an_id_count_as_one(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 20)).astype(np.float32))]
    once = found(spark, write(spark, tmp_path / "once", embeddings=rows))
    assert found(spark, write(spark, tmp_path / "repeated", embeddings=rows + rows[:60] + rows[:1] * 5)) == once
    other = [(3, [9.0] * 20)]  # id 3 again, with a larger vector
    assert found(spark, write(spark, tmp_path / "other", embeddings=rows + other)) == once


def test_lists_needed_cover_the_true_neighbours(spark):
    """Made-up vectors in tight groups need one list; without groups many lists are needed."""
    rng = np.random.default_rng(2)
    groups = np.eye(20)[:8]
    for spread, fits in ((0.01, lambda n: n == 1), (5.0, lambda n: n > 3)):
        vectors = groups[np.arange(800) % 8] + spread * rng.normal(size=(800, 20))
        at = np.argmax(nearest.unit(vectors) @ groups.T, axis=1)
        listed = spark.createDataFrame([(i, v.tolist(), int(at[i])) for i, v in enumerate(vectors)],
                                       "vec_id long, embedding array<double>, list int")
        trials = listed.where("vec_id < 50").toPandas()
        assert fits(nearest.lists_needed(listed, trials, groups, 5, 0.95))
