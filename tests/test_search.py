"""Searching the small corpus: one-word, multi-word and the result text."""

import pytest

from lexdex.operators import search
from lexdex.plans.build import index_parts
from lexdex.plans.stored_jobs import search_word_in

QUERIES = ["DESTINY", "destiny!", "the", "unicorn", "cat dog", "cat cat", "the cat", "", None]
ONE_WORD = [4, 0, 0, 0, 0, 0, 0, 0, 0]
ANY = [4, 4, 0, 0, 4, 2, 2, 0, 0]
ALL = [4, 4, 0, 0, 3, 2, 0, 0, 0]


@pytest.fixture
def postings(small_corpus):
    return index_parts(small_corpus, 20).postings


@pytest.fixture
def requests(spark):
    rows = []
    for i, q in enumerate(QUERIES):
        rows.append((i, q, "any"))
        rows.append((100 + i, q, " ALL"))
    return spark.createDataFrame(rows, "request_id bigint, query string, mode string")


def test_one_word_hits(postings, requests):
    summary = {r.request_id: r for r in search.hit_summary(postings, requests).collect()}
    assert [summary[i].n_results for i in range(len(QUERIES))] == ONE_WORD
    assert summary[0].n_docs == 2 and summary[0].found
    hits = search.search_batch(postings, requests).where("request_id = 0").count()
    assert hits == 4


def test_multi_word_modes(postings, requests):
    summary = {r.request_id: r for r in search.multi_word_summary(postings, requests).collect()}
    assert [summary[i].n_results for i in range(len(QUERIES))] == ANY
    assert [summary[100 + i].n_results for i in range(len(QUERIES))] == ALL
    assert summary[100].mode_used == "all" and summary[0].mode_used == "any"
    assert summary[7].n_words == 0 and summary[8].n_words == 0
    assert summary[4].n_words == 2 and summary[5].n_words == 1


def test_search_term_ignores_case_only(postings):
    assert search.search_term(postings, "DESTINY").count() == 4
    assert search.search_term(postings, " destiny").count() == 0
    assert search.search_term(postings, "").count() == 0


def test_report_lists_hits_in_order(spark):
    # Made-up titles and places.
    rows = [
        ("lantern", "The Tin Harbour.txt", 812, 3),
        ("lantern", "A Winter Ferry.txt", 40, 7),
        ("lantern", "Nine Maps.txt", 1205, 1),
        ("lantern", "Nine Maps.txt", 96, 2),
    ]
    postings = spark.createDataFrame(rows, "word string, doc string, line_no bigint, pos bigint")
    row = search_word_in(postings, "lantern").first()
    assert row.report == (
        "Results for lantern:\n\n"
        "A Winter Ferry.txt,40,7\n"
        "Nine Maps.txt,96,2\n"
        "Nine Maps.txt,1205,1\n"
        "The Tin Harbour.txt,812,3\n"
        "\nAbout 4 results,"
    )
    assert row.n_results == 4
    miss = search_word_in(postings, "Unicorn").first()
    assert miss.report == "Results for Unicorn:\n\n404 Not Found!" and miss.n_results == 0


def test_one_hit_still_reads_results(spark):
    postings = spark.createDataFrame([("w", "a", 0, 1)], "word string, doc string, line_no bigint, pos bigint")
    assert search_word_in(postings, "W").first().report == "Results for W:\n\na,0,1\n\nAbout 1 results,"


def test_null_query_report(postings, spark):
    requests = spark.createDataFrame([(1, None)], "request_id bigint, query string")
    assert search.search_reports(postings, requests).first().report == "Results for null:\n\n404 Not Found!"


def test_stored_reports_keep_a_long_text_once(spark, tmp_path):
    from pyspark.sql import functions as F

    # 160 made-up words with lists of about 90 KB, each asked by ten requests.
    word = F.concat(F.lit("word"), F.col("id") % 160)
    postings = spark.range(320_000).select(word.alias("word"), F.md5(F.col("id").cast("string")).alias("doc"), F.col("id").alias("line_no"), F.lit(1).cast("bigint").alias("pos"))
    requests = spark.range(1600).select(F.col("id").alias("request_id"), word.alias("query"))
    search.search_reports(postings, requests).write.parquet(f"{tmp_path}/reports")
    stored = sum(f.stat().st_size for f in (tmp_path / "reports").glob("*.parquet"))
    reports = spark.read.parquet(f"{tmp_path}/reports").select("report")
    assert reports.count() == 1600
    assert stored < 1.5 * reports.distinct().agg(F.sum(F.octet_length("report"))).first()[0]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_words_are_salted_without_changing_results(spark, postings, monkeypatch):
    from lexdex.operators import skew

    # Three quarters of the requests ask one word, in both modes.
    rows = [(i, "Destiny" if i % 4 else "cat", "any" if i % 3 else "all") for i in range(40)]
    rows += [(1000, "the cat", "all"), (1001, None, "any"), (1002, "destiny cat", "all")]
    requests = spark.createDataFrame(rows, "request_id bigint, query string, mode string")
    by_word = {}
    for p in postings.collect():
        by_word.setdefault(p.word, []).append((p.doc, p.line_no, p.pos))
    expected = sorted(
        (rid, q.lower(), *hit) for rid, q, _ in rows if q is not None for hit in by_word.get(q.lower(), [])
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    for fn in (search.search_batch, search.hit_summary, search.search_reports, search.search_multi_word):
        plain = fn(postings, requests, rows_per_task=10**9)
        salted = fn(postings, requests, rows_per_task=3)
        assert "xxhash64" in salted._jdf.queryExecution().executedPlan().toString()
        assert rows_of(salted) == rows_of(plain)
    assert rows_of(search.search_batch(postings, requests, rows_per_task=3)) == expected


def test_hot_words_per_day_match_a_brute_force_count(spark, monkeypatch):
    import random
    from collections import Counter
    from datetime import datetime, timedelta, timezone

    monkeypatch.setattr(search, "TOP_K_BUCKETS", 3)
    rnd = random.Random(5)
    start = datetime(2026, 3, 1, 22, 0, tzinfo=timezone.utc)
    words = ["Lantern", "lantern", "moth", "Moth ", "ember", "ash", "", None]
    rows = [(i, rnd.choice(words), start + timedelta(minutes=rnd.randint(0, 60 * 30))) for i in range(300)]
    requests = spark.createDataFrame(rows, "request_id bigint, query string, issued_at timestamp")
    got = sorted((str(r.day), r.rank, r.word, r.n_requests, round(r.share, 9))
                 for r in search.hot_words_per_day(requests, k=2).collect())
    expected = []
    for day in sorted({t.date() for _, _, t in rows}):
        todays = [q for _, q, t in rows if t.date() == day]
        counts = Counter(q.lower() for q in todays if q)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        expected += [(str(day), i + 1, w, n, round(n / len(todays), 9)) for i, (w, n) in enumerate(top)]
    assert got == sorted(expected)


def test_term_search_on_documents_holding_it_equals_search_on_all_postings(spark):
    from compare import data_dir
    from pyspark.sql import functions as F

    from lexdex.plans import corpus_jobs, search_jobs

    tables_dir = data_dir("odd")
    everything = corpus_jobs.postings(spark, tables_dir)
    words = [r.word for r in everything.select("word").distinct().orderBy(F.length("word").desc(), "word").limit(3).collect()]
    words += [r.word for r in everything.where(~F.col("word").rlike("^[a-z0-9]+$")).select("word").distinct().limit(3).collect()]
    for term in words + [w.upper() for w in words] + ["", " " + words[0], "ΟΔΟΣ", "İ"]:
        got = sorted(tuple(r) for r in search_jobs.search_term(spark, tables_dir, term).collect())
        assert got == sorted(tuple(r) for r in search.search_term(everything, term).collect()), term


def test_multi_word_counts_come_without_listing_hits(spark, postings, monkeypatch):
    queries = ["destiny dog", "dog Destiny", "the cat", "destiny", "dog unknown", "...", None, "cat flap destiny"]
    asked = [(2 * i + j, q, m) for i, q in enumerate(queries) for j, m in enumerate(("any", "ALL"))]
    requests = spark.createDataFrame(asked, "request_id bigint, query string, mode string")
    hits = search.search_multi_word(postings, requests).collect()
    monkeypatch.setattr(search, "search_multi_word", None)
    for rows_per_task in (None, 1):
        got = {r["request_id"]: (r["n_results"], r["n_docs"], r["found"]) for r in search.multi_word_summary(postings, requests, rows_per_task).collect()}
        for i, _, _ in asked:
            own = [h["doc"] for h in hits if h["request_id"] == i]
            assert got.pop(i) == (len(own), len(set(own)), bool(own))
        assert not got
