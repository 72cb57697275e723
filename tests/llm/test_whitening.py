import numpy as np
import pytest
from pyspark.sql import functions as F

from lexdex.llm import whitening
from lexdex.llm.jobs import whiten_embeddings
from lexdex.llm.whitening import whiten


def _numpy(vectors, components):
    """Eigenvalues, and the vectors in the coordinates of their covariance's eigenvectors."""
    x = np.array(vectors, float)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    return values, centred @ axes[:, :components] / np.sqrt(values[:components])


@pytest.mark.parametrize("block_values", [12, 1 << 18])
def test_coordinates_equal_numpy(spark, monkeypatch, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(150, 4)) @ rng.normal(size=(4, 4)) + 1000).tolist()
    odd = [None, [], [1.0], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf")] * 4]
    rows = [(i, v, "kept") for i, v in enumerate([*vectors, *odd])]
    found = whiten(spark.createDataFrame(rows, "id bigint, v array<double>, whitened string").repartition(3), "v", 3)
    values, want = _numpy(vectors, 3)
    got = {r["id"]: r["whitened"] for r in found.rows.collect()}
    assert found.n == 150 and set(got) == set(range(150)) and found.rows.columns == ["id", "v", "whitened"]
    got = np.array([got[i] for i in range(150)])
    signs = np.sign((got * want).sum(0))
    assert np.abs(got * signs - want).max() < 1e-8
    assert np.allclose(found.explained, values[:3] / values.sum()) and found.identity_error < 1e-9


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "id bigint, v array<double>")
    assert [r["whitened"] for r in whiten(table, "v", 5).rows.collect()] == [[]] * 3
    flat = whiten(spark.createDataFrame([(k, [float(k), 1.0]) for k in range(5)], table.schema), "v", 5)
    assert flat.explained == [1.0] and flat.rows.count() == 5
    assert whiten(table.limit(0), "v", 5).rows.count() == 0


def test_job_on_whole_steps(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(80, 5)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(80, None, 0), (81, [float("nan")] * 5, 0)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whiten_embeddings(spark, str(tmp_path), 3)
    steps = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    deviation = ((80 * steps - steps.sum(0)) ** 2).sum(1)
    values, want = _numpy(steps, 3)
    got = result.collect()
    assert len(got) == 240 and {r["component"] for r in got} == {1, 2, 3} and {r["n"] for r in got} == {80}
    for r in got:
        i, k = r["vec_id"], r["component"] - 1
        assert r["deviation"] == deviation[i]
        assert abs(abs(r["whitened"]) - abs(want[i, k])) < 1e-6
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["identity_error"] < 1e-9
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whiten_embeddings(spark, f"{tmp_path}/none").select(F.col("vec_id")).count() == 0
