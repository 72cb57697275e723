"""Search jobs: the logged requests answered against the index of the text files.

Each job takes a SparkSession and the folder of input tables and answers the
whole search log in one distributed job, instead of one process per word.

With ``index_dir``, the output folder of an earlier :func:`build_index`, requests
are answered from its stored postings, of which only the asked words' buckets are
read.  Without it the text files are indexed for the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search
from ..session import work_dir
from ..sources import tables
from .build import postings_of_asked
from .corpus_jobs import occurrences_of_asked_words, postings, postings_of_term

#: Term looked up by :func:`search_term` when none is given.
DEFAULT_TERM = "Graisfourn"


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests: request_id, query, mode, session_id, issued_at."""
    return tables.search_log(spark, tables_dir).select("request_id", "query", "mode", "session_id", "issued_at")


def _postings(spark: SparkSession, tables_dir: str, index_dir: str | None) -> search.PostingsSource:
    return postings_of_asked(spark, f"{index_dir}/postings") if index_dir else postings(spark, tables_dir)


def _occurrences(spark: SparkSession, tables_dir: str, index_dir: str | None) -> search.PostingsSource:
    return postings_of_asked(spark, f"{index_dir}/postings") if index_dir else occurrences_of_asked_words(spark, tables_dir)


def search_term(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Every location of one word in the index of the text files, ignoring the word's case."""
    return search.search_term(postings_of_term(spark, tables_dir, term), term)


def search_log_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None, index_dir: str | None = None) -> DataFrame:
    """Every posting matching each logged one-word request; stored as a table."""
    hits = search.search_batch(_postings(spark, tables_dir, index_dir), requests(spark, tables_dir))
    out = out_dir or work_dir(spark, "search_log_hits")
    hits.write.parquet(f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")


def search_log_summary(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Per request: hits, documents hit and whether anything was found."""
    return search.hit_summary(_occurrences(spark, tables_dir, index_dir), requests(spark, tables_dir))


def search_log_reports(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """The result text of every logged one-word request."""
    return search.search_reports(_postings(spark, tables_dir, index_dir), requests(spark, tables_dir)).select("request_id", "report")


def search_log_multi_word(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Hits of multi-word requests, combined under each request's mode (any or all)."""
    return search.search_multi_word(_postings(spark, tables_dir, index_dir), requests(spark, tables_dir))


def search_log_multi_word_summary(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Per request: query words, multi-word hits, documents hit, found."""
    return search.multi_word_summary(_occurrences(spark, tables_dir, index_dir), requests(spark, tables_dir))


def search_log_hot_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most asked query words of each day and their share of the day's requests.

    Sizes the skew handling of batch search: a word with a large share is
    the key that salting spreads over several tasks.
    """
    return search.hot_words_per_day(requests(spark, tables_dir))


def zero_result_queries(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Query texts (case-folded) that found nothing, with request and session counts."""
    reqs = requests(spark, tables_dir)
    summary = search.hit_summary(_occurrences(spark, tables_dir, index_dir), reqs)
    return search.zero_result_queries(summary, reqs)
