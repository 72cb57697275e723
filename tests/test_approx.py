"""The sketch-based estimates against exact counts of the same tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lexdex.operators.index import posting_list_sizes
from lexdex.plans import corpus_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def exact_counts(spark, tables_dir):
    return {r.word: r.freq for r in corpus_jobs.vocabulary(spark, tables_dir).word_counts.collect()}


def test_vocabulary_estimate_within_five_percent(spark, tables_dir, exact_counts):
    row = corpus_jobs.approx_vocabulary_size(spark, tables_dir).first()
    assert row.n_tokens == sum(exact_counts.values())
    assert abs(row.vocab_estimate - len(exact_counts)) <= 0.05 * len(exact_counts)


def test_frequent_words_reported_with_bounded_error(spark, tables_dir, exact_counts):
    n = sum(exact_counts.values())
    got = {r.word: r.est_freq for r in corpus_jobs.approx_top_words(spark, tables_dir).collect()}
    assert {w for w, f in exact_counts.items() if f >= 0.001 * n} <= set(got)
    for word, est in got.items():
        assert exact_counts[word] >= 0.0005 * n
        assert abs(est - exact_counts[word]) <= 0.0005 * n


def test_posting_list_quantiles_by_rank(spark, tables_dir):
    sizes = posting_list_sizes(corpus_jobs.postings(spark, tables_dir)).select("n_postings")
    lengths = sorted(r.n_postings for r in sizes.collect())
    w = len(lengths)
    first = {}
    for i, length in enumerate(lengths, start=1):
        first.setdefault(length, i)
    last = {length: i for i, length in enumerate(lengths, start=1)}
    got = {r.q: r.length for r in corpus_jobs.approx_posting_list_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        length = got[q]
        assert length in first, (q, length)
        # Some position holding this length lies within 0.001 W of q W.
        assert first[length] <= q * w + 0.001 * w + 1 and last[length] >= q * w - 0.001 * w, (q, length)


def test_frequent_words_of_a_skewed_corpus(spark):
    # A made-up corpus where one word is a third of all tokens.
    docs = [(f"d{i}", "the " * 50 + " ".join(f"w{i}x{j}" for j in range(100))) for i in range(30)]
    corpus = spark.createDataFrame(docs, "doc string, text string")
    from lexdex.operators import approx
    from lexdex.operators.text import tokenize

    tokens = tokenize(corpus, keep=())
    exact = Counter(r.word for r in tokens.collect())
    got = {r.word: r.est_freq for r in approx.top_words(tokens).collect()}
    assert set(got) == {"the"} and abs(got["the"] - exact["the"]) <= 0.0005 * sum(exact.values())
    assert tokens.agg(F.count(F.lit(1))).first()[0] == sum(exact.values())
