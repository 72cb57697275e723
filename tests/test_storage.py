"""Round trips through real folders: corpus files, stored text outputs, the stored index."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from lexdex.plans import stored_jobs
from lexdex.plans.build import build_index, index_parts


def test_build_never_replaces_an_earlier_build_and_is_repeatable(spark, tmp_path, small_corpus):
    out = str(tmp_path / "build")
    first = build_index(small_corpus, out, 20)
    rows1 = sorted(tuple(r) for r in first.postings.collect())
    with pytest.raises(PySparkException):
        build_index(small_corpus, out, 50)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/postings").select(*first.postings.columns).collect()) == rows1
    assert build_index(small_corpus, str(tmp_path / "other"), 50).postings.count() == 4
    again = build_index(small_corpus, str(tmp_path / "again"), 20)
    assert sorted(tuple(r) for r in again.postings.collect()) == rows1
    assert sorted(r.word for r in spark.read.parquet(f"{out}/stop_words").collect()) == ["the"]


def test_stored_postings_lookup_is_pushed_to_the_scan(spark, tmp_path, small_corpus):
    from lexdex.operators.search import search_term

    stored_index = build_index(small_corpus, str(tmp_path / "b"), 20)
    plan = search_term(stored_index.postings, "Destiny")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,destiny)]" in plan


def test_stored_postings_spread_a_frequent_word_and_stay_sorted(spark, tmp_path):
    from lexdex.plans.build import write_postings

    rows = [("hot", f"d{i % 7}", i, 1) for i in range(300)] + [(f"w{i:03d}", "d0", i, 2) for i in range(40)]
    postings = spark.createDataFrame(rows, "word string, doc string, line_no bigint, pos bigint")
    counts = postings.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    stored_df = write_postings(postings, str(tmp_path / "p"), len(rows), counts, per_task=50).drop("bucket")
    assert sorted(tuple(r) for r in stored_df.collect()) == sorted(rows)
    files = {}
    for r in stored_df.select("word", "doc", "line_no", "pos", F.col("_metadata.file_name").alias("f")).collect():
        files.setdefault(r.f, []).append((r.word, r.doc, r.line_no, r.pos))
    # Collected in file order, every file is sorted; the frequent word spans several files.
    assert all(part == sorted(part) for part in files.values())
    assert sum(1 for part in files.values() if any(w == "hot" for w, *_ in part)) > 1


def test_results_do_not_depend_on_partitioning(spark, small_corpus):
    a = sorted(tuple(r) for r in index_parts(small_corpus, 20).postings.collect())
    b = sorted(tuple(r) for r in index_parts(small_corpus.repartition(7), 20).postings.collect())
    assert a == b


def test_lookup_reads_only_the_bucket_of_its_word(spark, tmp_path):
    from lexdex.operators.search import search_term
    from lexdex.plans.build import lookup, write_postings

    rows = [(f"w{i % 37}", f"d{i % 5}", i, 1 + i % 3) for i in range(400)] + [("Σ", "d0", 0, 1), ("ς", "d0", 0, 2)]
    postings = spark.createDataFrame(rows, "word string, doc string, line_no bigint, pos bigint")
    counts = postings.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    path = str(tmp_path / "p")
    stored_df = write_postings(postings, path, len(rows), counts, per_task=20, per_bucket=100).drop("bucket")
    assert sorted(tuple(r) for r in stored_df.collect()) == sorted(rows)
    buckets = [d for d in os.listdir(path) if d.startswith("bucket=")]
    assert len(buckets) > 1
    for term in ("W7", "w36", "absent", "", "ς"):
        found = lookup(spark, path, term)
        assert sorted(tuple(r) for r in found.collect()) == sorted(tuple(r) for r in search_term(stored_df, term).collect())
        files = found.inputFiles()
        assert len({f.split("/bucket=")[1].split("/")[0] for f in files}) <= 1


def test_stored_index_lookup_prunes_to_one_bucket(spark, tmp_path, small_corpus, monkeypatch):
    from lexdex.operators.search import search_term
    from lexdex.plans import build

    monkeypatch.setattr(build, "POSTINGS_PER_BUCKET", 3)
    stored_index = build.build_index(small_corpus, str(tmp_path / "b"), 0)
    assert stored_index.n_buckets > 1
    for term in ("DESTINY", "the", "flap", "unicorn"):
        found = stored_index.lookup(term)
        assert sorted(tuple(r) for r in found.collect()) == sorted(
            tuple(r) for r in search_term(stored_index.postings, term).collect()
        )
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word," in plan


def test_any_bytes_make_a_corpus_and_both_modes_agree(spark, tmp_path):
    """Made-up files: Latin-1 text, a byte order mark, and plain text."""
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "latin.txt").write_bytes("caf\u00e9 noir\nbar".encode("latin-1"))
    (folder / "mark.txt").write_bytes(b"\xef\xbb\xbfthe first word\n")
    (folder / "plain.txt").write_bytes("the \u00e9clair".encode())
    found = []
    for line_mode in (False, True):
        out = str(tmp_path / f"out{line_mode}")
        stored_jobs.full_text_run_folder(spark, str(folder), out, line_mode=line_mode)
        found.append(sorted(r[0] for r in spark.read.text(f"{out}/index").collect()))
    assert found[0] == found[1]
    assert "first\tmark.txt,0,2;" in found[0] and any(line.startswith("the\tmark.txt,0,1;") for line in found[0])


def test_compacted_index_keeps_tabs_and_returns_in_names(spark, tmp_path):
    """Made-up stored lines whose document names hold a tab or a carriage return."""
    lines = [("part-0", 0, "w\ta\tb.txt,1,2;"), ("part-0", 1, "w\tc\rd.txt,3,4;")]
    table = tmp_path / "index_lines.parquet"
    spark.createDataFrame(lines, "part_file string, line_no bigint, line string").write.parquet(str(table))
    rows = stored_jobs.compact_text_index(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("w", "a\tb.txt,1,2;c\rd.txt,3,4;", 2)]
