"""Distributed building blocks checked against brute-force Python versions."""

import random

from pyspark.sql import functions as F

from lexdex.operators import ranking, skew
from lexdex.operators.line_mode import number_lines_line_mode
from lexdex.operators.vocabulary import Vocabulary, frequency_order
from lexdex.sources.tables import drop_copies, read_located


def test_global_rank_matches_sorted_order(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 50)
    rnd = random.Random(7)
    rows = [(f"w{i}", rnd.randint(1, 20)) for i in range(1000)]
    df = spark.createDataFrame(rows, "word string, freq bigint").repartition(5)
    got = [(r.rank, r.word, r.freq) for r in ranking.with_global_rank(df, frequency_order(), len(rows)).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got) == [(i + 1, w, f) for i, (w, f) in enumerate(expected)]


def test_top_k_and_exact_ranking_agree(spark):
    rnd = random.Random(3)
    rows = [(f"w{i:04d}", rnd.randint(1, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, freq bigint")
    by_limit = ranking.first_rows(df, frequency_order(), 37, 500, limit_bound=1000).collect()
    by_rank = ranking.first_rows(df, frequency_order(), 37, 500, limit_bound=10).collect()
    assert sorted(tuple(r) for r in by_limit) == sorted(tuple(r) for r in by_rank)
    assert len(by_limit) == 37


def test_line_mode_numbering_across_blocks_and_repeats(spark):
    rnd = random.Random(11)
    rows, expected = [], []
    for f in range(4):
        offset = 0
        for n in range(rnd.randint(0, 60) + (200 if f == 0 else 0)):
            line = "x" * rnd.randint(0, 9)
            expected.append((f"file {f}", offset, line, n))
            rows.append((f"file {f}", offset, line))
            offset += len(line) + 1
    rows += rows[10:40]  # a block delivered twice
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string").repartition(6)
    got = number_lines_line_mode(df, block_bytes=16).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_drop_copies_keeps_one_row_per_key(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c"), (3, "c")]
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame(rows, "id bigint, v string").coalesce(1).write.parquet(path)
    located = read_located(spark, path)
    assert sorted(tuple(r) for r in drop_copies(located, ["id"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in drop_copies(read_located(spark, path), ["id"], max_broadcast=0).collect()) == [
        (1, "a"), (2, "b"), (3, "c")
    ]


def test_vocabulary_totals(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "word string, freq bigint")
    vocab = Vocabulary.of(df)
    assert (vocab.vocab_size, vocab.n_tokens) == (2, 4)
    assert [tuple(r) for r in vocab.ranked().orderBy("rank").collect()] == [(1, "a", 3), (2, "b", 1)]
    assert vocab.ranked().where(F.col("rank") > 2).count() == 0


def test_large_stop_lists_rank_only_the_words_at_or_above_the_boundary(spark, monkeypatch):
    from lexdex.operators import vocabulary

    rnd = random.Random(13)
    rows = [(f"w{i:04d}", rnd.choice([1, 1, 1, 2, 2, 3, 5, 8, 13])) for i in range(800)]
    df = spark.createDataFrame(rows, "word string, freq bigint").repartition(4)
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    vocab = Vocabulary.of(df)
    monkeypatch.setattr(vocabulary, "HISTOGRAM_FROM", 0)
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 40)
    for limit in (5, 1000):
        monkeypatch.setattr(vocabulary, "TOP_K_LIMIT", limit)
        for percent in (1, 7, 50, 100):
            k = 800 * percent // 100
            got = sorted((r.rank, r.word, r.freq) for r in vocab.stop_words(percent).collect())
            assert got == [(i + 1, w, f) for i, (w, f) in enumerate(expected[:k])]
    freq, n, tied = vocabulary.boundary_frequency(df, 100)
    assert n >= 100 > sum(1 for _, f in rows if f > freq) and n == sum(1 for _, f in rows if f >= freq)
    assert tied == sum(1 for _, f in rows if f == freq)
    assert vocabulary.boundary_frequency(df, 801) is None


def test_stop_rate_sweep_matches_a_brute_force_ranking(spark):
    from lexdex.operators.vocabulary import stop_rate_sweep

    rnd = random.Random(17)
    for n_words in (1, 7, 99, 100, 257):
        rows = [(f"w{i:04d}", rnd.choice([1, 1, 2, 3, 3, 9, 40])) for i in range(n_words)]
        ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
        total = sum(f for _, f in rows)
        expected = []
        for p in range(101):
            k = n_words * p // 100
            stopped = sum(f for _, f in ranked[:k])
            longest = ranked[k][1] if k < n_words else 0
            expected.append((p, k, stopped, total - stopped, longest))
        vocab = Vocabulary.of(spark.createDataFrame(rows, "word string, freq bigint"))
        assert sorted(tuple(r) for r in stop_rate_sweep(vocab).collect()) == expected


def test_few_requests_for_a_long_posting_list_are_spread_over_tasks(spark):
    left = spark.createDataFrame([(k, "long") for k in range(3)] + [(3, "short"), (4, None), (5, "unknown")], "id bigint, word string")
    right = spark.createDataFrame([("long", k) for k in range(800)] + [("short", 1), ("other", 2)], "word string, pos bigint")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = skew.product_join(left, right, "word", ["id"], ["pos"], skew.count_keys(left, "word"), rows_per_task=100)
        rows = joined.select("id", "word", "pos", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r[:3] for r in rows) == sorted([(i, "long", p) for i in range(3) for p in range(800)] + [(3, "short", 1)])
    assert len({r["task"] for r in rows if r["word"] == "long"}) > 4


def test_hot_keys_stay_few_enough_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 4)
    asked = spark.createDataFrame([(i, f"w{i % 10}" if i < 100 else "w0") for i in range(200)], "id bigint, word string")
    keys = skew.count_keys(asked, "word", rows_per_task=5)
    assert keys.n_hot == keys.hot().count() == 1
    found = spark.createDataFrame([(f"w{i}", i) for i in range(9)], "word string, n bigint")
    salted = skew.skew_join(asked, found, "word", "left", F.col("id"), keys)
    assert sorted(map(str, salted.select("id", "word", "n").collect())) == sorted(map(str, asked.join(found, "word", "left").select("id", "word", "n").collect()))
