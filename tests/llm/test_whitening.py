import numpy as np
import pytest

from shelfcast.llm import whitening


@pytest.mark.parametrize("values", [[9, 5, 5, 1, 0, 0], [1], [3, 3, 3], [1e9, 1, 1e-3, 0], list(range(1, 65)), [0, 0]])
def test_components_are_eigenvectors(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    matrix = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    scale = max(max(values), 1)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale * size)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale * size)


def by_hand(rows):
    steps = np.floor(64 * np.array(rows, dtype=np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    away = n * steps - sums
    return n, (away * away).sum(axis=1), away / n @ vectors[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_whitening_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((300, 20)) * np.linspace(1, 4, 20)).tolist()
    rows += rows[:50]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0], []]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>").selectExpr("*", "1 AS steps")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.embedding_whitening(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    n, deviation, whitened, explained = by_hand(rows)
    assert len(found) == 350 * 16 and set(found["n"]) == {n} == {300}
    assert (found["deviation"].to_numpy().reshape(350, 16) == deviation[:, None]).all()
    ours = found["whitened"].to_numpy().reshape(350, 16)
    ours *= np.sign(ours[0] * whitened[0, :16])
    assert np.allclose(ours, whitened[:, :16], atol=1e-9)
    assert np.allclose(found["explained"].to_numpy().reshape(350, 16), explained[:16], rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_vectors_without_variance(spark, tmp_path):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    for name, table in (("equal", rows), ("empty", rows.limit(0)), ("line", rows.union(spark.sql("SELECT 4L, array(1f, 1f)")))):
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = whitening.embedding_whitening(spark, f"{tmp_path}/{name}").collect()
        assert [r["component"] for r in found] == ([1, 1, 1] if name == "line" else [])


def test_very_large_entries(spark):
    table = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    steps = whitening.grid_vectors(table)
    found = whitening.whiten(steps, whitening.fit_whitening(steps.select("steps"))).orderBy("vec_id").collect()
    assert [r["deviation"] is None for r in found] == [True, True, False]
