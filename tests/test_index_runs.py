"""Readers of a place find the newest complete run and nothing else."""

import pytest

from compare import data_dir
from lexdex.plans import index_runs
from lexdex.plans.corpus_jobs import build_index


def words(index):
    return {r["word"] for r in index.word_counts.collect()}


def test_newest_complete_run_is_current(spark, out_dir, monkeypatch):
    corpus = lambda text: spark.createDataFrame([("a", text)], "doc string, text string")
    with pytest.raises(FileNotFoundError):
        index_runs.open_current(spark, out_dir)
    index_runs.rebuild_index(corpus("one two"), out_dir)
    index_runs.rebuild_index(corpus("two three"), out_dir)
    assert words(index_runs.open_current(spark, out_dir)) == {"two", "three"}

    def stops_half_way(docs, path, percent):
        docs.write.parquet(f"{path}/word_counts")
        raise RuntimeError("stopped")

    monkeypatch.setattr(index_runs, "build_index", stops_half_way)
    with pytest.raises(RuntimeError):
        index_runs.rebuild_index(corpus("four"), out_dir)
    assert words(index_runs.open_current(spark, out_dir)) == {"two", "three"}


def test_second_run_shows_nothing_of_the_first(spark):
    rows = index_runs.replace_index_run(spark, data_dir("sf0.001")).collect()
    assert {r["run"] for r in rows} == {1, 2}
    assert all(r["n_postings"] == (0 if r["is_stop_word"] else r["freq"]) for r in rows)
    fresh = {r["word"]: r["count"] for r in build_index(spark, data_dir("sf0.001")).groupBy("word").count().collect()}
    assert {r["word"]: r["n_postings"] for r in rows if r["run"] == 2 and r["n_postings"]} == fresh
