"""Stop lists, posting lists and the text form of the index on the small corpus."""

import pytest
from pyspark.sql import functions as F

from lexdex.operators import index as index_ops
from lexdex.plans.build import index_parts
from lexdex.plans.stored_jobs import text_index

EXPECTED_TEXT_INDEX_AT_20 = [
    "cat\tA Night's Dream.txt,0,2;B, Part 1.txt,0,3;",
    "destiny\tA Night's Dream.txt,2,4;B, Part 1.txt,0,1;B, Part 1.txt,2,2;B, Part 1.txt,2,3;",
    "dog\tA Night's Dream.txt,0,4;A Night's Dream.txt,2,2;",
    "flap\tB, Part 1.txt,0,4;",
    "s\tA Night's Dream.txt,2,3;",
]


@pytest.mark.parametrize(
    "percent, stop, n_postings",
    [(1, [], 15), (20, ["the"], 10), (50, ["the", "destiny", "cat"], 4), (100, ["the", "destiny", "cat", "dog", "flap", "s"], 0)],
)
def test_stop_lists_and_postings(small_corpus, percent, stop, n_postings):
    parts = index_parts(small_corpus, percent)
    assert [r.word for r in parts.stop_words.orderBy("rank").collect()] == stop
    assert parts.postings.count() == n_postings
    assert parts.vocab.n_tokens == 15


def test_text_index_at_20_percent(small_corpus):
    parts = index_parts(small_corpus, 20)
    lines = [f"{r.word}\t{r.postings_text}" for r in text_index(parts.postings).orderBy("word").collect()]
    assert lines == EXPECTED_TEXT_INDEX_AT_20


def test_positions_keep_gaps_of_removed_stop_words(small_corpus):
    parts = index_parts(small_corpus, 20)
    night = sorted((r.line_no, r.pos) for r in parts.postings.where(F.col("doc") == "A Night's Dream.txt").collect())
    assert night == [(0, 2), (0, 4), (2, 2), (2, 3), (2, 4)]


def test_no_stop_word_is_indexed_and_counts_add_up(small_corpus):
    parts = index_parts(small_corpus, 50)
    stop = {r.word for r in parts.stop_words.collect()}
    assert not {r.word for r in parts.postings.collect()} & stop
    stopped = sum(r.freq for r in parts.stop_words.collect())
    assert parts.postings.count() + stopped == parts.vocab.n_tokens


def test_tie_at_cutoff_goes_to_lower_word(small_corpus):
    parts = index_parts(small_corpus, 50)
    assert "cat" in {r.word for r in parts.stop_words.collect()}
    assert "dog" in {r.word for r in parts.postings.collect()}


def test_decoding_inverts_encoding(spark, small_corpus):
    parts = index_parts(small_corpus, 20)
    encoded = text_index(parts.postings)
    lines = encoded.select(
        F.lit("p").alias("part_file"), F.monotonically_increasing_id().alias("line_no"),
        F.concat_ws("\t", "word", "postings_text").alias("line"),
    )
    decoded = sorted(tuple(r) for r in index_ops.decode_postings(lines).collect())
    original = sorted(tuple(r) for r in parts.postings.distinct().collect())
    assert decoded == original


def stored(spark, *lines):
    return spark.createDataFrame([("part-0", i, ln) for i, ln in enumerate(lines)], "part_file string, line_no bigint, line string")


def test_decode_skips_empty_entries(spark):
    rows = index_ops.decode_postings(stored(spark, "w\ta,0,1;;b,2,3;;")).collect()
    assert sorted(tuple(r) for r in rows) == [("w", "a", 0, 1), ("w", "b", 2, 3)]


def test_decode_keeps_commas_and_spaces_in_names(spark):
    rows = index_ops.decode_postings(stored(spark, "w\tHenry IV, Part 1.txt,12,3;")).collect()
    assert [tuple(r) for r in rows] == [("w", "Henry IV, Part 1.txt", 12, 3)]


def test_decode_merges_repeated_words(spark):
    rows = index_ops.decode_postings(stored(spark, "w\ta,0,1;", "w\ta,0,1;b,0,1;")).collect()
    assert sorted(tuple(r) for r in rows) == [("w", "a", 0, 1), ("w", "b", 0, 1)]


def test_rejects(spark):
    lines = stored(
        spark,
        "w\ta,0,1;",
        "orphan",
        "",
        "x\t",
        "y\t;;",
        "z\ta,1,x;a,1,x;b,007,2;c,99999999999999999999,1;nocomma;",
    )
    got = sorted((r.line_no, r.kind, r.word, r.entry) for r in index_ops.index_rejects(lines).collect())
    assert got == [
        (1, "no_tab", None, "orphan"),
        (2, "no_tab", None, ""),
        (3, "no_entries", "x", ""),
        (4, "no_entries", "y", ";;"),
        (5, "bad_entry", "z", "a,1,x"),
        (5, "bad_entry", "z", "c,99999999999999999999,1"),
        (5, "bad_entry", "z", "nocomma"),
    ]
    postings = sorted(tuple(r) for r in index_ops.decode_postings(lines).collect())
    assert postings == [("w", "a", 0, 1), ("z", "b", 7, 2)]


def test_compact_text_index_sorts_and_drops_repeats(spark):
    lines = stored(spark, "w\tb,1,1;a,10,2;", "w\ta,2,2;a,10,2;", "v\tc,0,01;")
    got = {r.word: (r.postings_text, r.n_postings) for r in index_ops.compact_text_index(index_ops.decode_postings(lines)).collect()}
    assert got == {"w": ("a,2,2;a,10,2;b,1,1;", 3), "v": ("c,0,1;", 1)}


def test_merge_index_parts_counts_documents(spark):
    lines = stored(spark, "w\tb,1,1;a,10,2;", "w\ta,2,2;")
    row = index_ops.merge_index_parts(index_ops.decode_postings(lines)).first()
    assert (row.n_postings, row.n_docs) == (3, 2)
    assert [tuple(p) for p in row.postings] == [("a", 2, 2), ("a", 10, 2), ("b", 1, 1)]


def test_long_word_lists_lose_their_most_frequent_words_first(spark, monkeypatch):
    from lexdex.operators import index

    monkeypatch.setattr(index, "MAX_BROADCAST_STOP_WORDS", 2)
    tokens = spark.createDataFrame([(w,) for w in "aaaabbbccdefg"], "word string")
    words = spark.createDataFrame([("a", 4), ("c", 2), ("b", 3), ("d", 1)], "word string, freq bigint")
    kept = index.remove_words(tokens, words, 4)
    assert sorted(r["word"] for r in kept.collect()) == ["e", "f", "g"]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("LeftAnti") == 2
