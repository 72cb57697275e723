"""Physical plans: no Python evaluation, map-side stop-word removal, pushed filters."""

from compare import data_dir
from lexdex.plans import archive_jobs, corpus_jobs, search_jobs, stored_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_paths_stay_in_the_jvm(spark):
    d = data_dir("sf0.001")
    for df in [
        corpus_jobs.postings(spark, d),
        search_jobs.search_log_multi_word(spark, d),
        search_jobs.search_log_reports(spark, d),
        stored_jobs.merge_index_parts(spark, d),
        archive_jobs.count_words_archive(spark, d),
    ]:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_stop_words_are_removed_by_a_broadcast_anti_join(spark):
    plan = plan_of(corpus_jobs.postings(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_word_counts_aggregate_before_the_shuffle(spark):
    from lexdex.operators.text import tokenize
    from lexdex.operators.vocabulary import word_count

    counts = word_count(tokenize(corpus_jobs.corpus(spark, data_dir("sf0.001")), keep=()))
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2  # partial, then final


def test_corpus_scan_reads_only_needed_columns(spark):
    plan = plan_of(corpus_jobs.corpus(spark, data_dir("sf0.001")).select("doc", "text"))
    assert "modified_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_hit_counts_never_split_texts_into_lines(spark):
    d = data_dir("sf0.001")
    for df in [search_jobs.search_log_summary(spark, d), search_jobs.search_log_multi_word_summary(spark, d)]:
        plan = plan_of(df)
        assert "posexplode" not in plan and "LeftSemi" in plan, plan


def test_stored_postings_lookup_reads_one_bucket(spark, tmp_path):
    from lexdex.plans.build import build_index

    docs = corpus_jobs.corpus(spark, data_dir("sf0.001")).select("doc", "text")
    stored_index = build_index(docs, str(tmp_path / "b"), 1)
    plan = plan_of(stored_index.lookup("Apache"))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,apache)" in plan


def test_searches_of_a_stored_index_read_only_the_asked_buckets(spark, tmp_path, monkeypatch):
    from lexdex.plans import build

    monkeypatch.setattr(build, "POSTINGS_PER_BUCKET", 100)
    d, index = data_dir("sf0.001"), str(tmp_path / "index")
    corpus_jobs.build_index(spark, d, out_dir=index)
    for job in (search_jobs.search_log_summary, search_jobs.search_log_multi_word, search_jobs.search_log_reports, search_jobs.zero_result_queries):
        assert sorted(map(str, job(spark, d, index_dir=index).collect())) == sorted(map(str, job(spark, d).collect()))
    plan = plan_of(search_jobs.search_log_summary(spark, d, index_dir=index))
    assert "PartitionFilters: [bucket" in plan or "PartitionFilters: [cast(bucket" in plan, plan
    assert "text_files" not in plan


def test_latest_changes_are_decided_without_texts(spark):
    from lexdex.plans import inbox_jobs

    plan = plan_of(inbox_jobs.current_files(spark, data_dir("sf0.001")))
    aggregates = [line for line in plan.split("\n") if "Aggregate" in line]
    assert aggregates and not any("text" in line for line in aggregates)
