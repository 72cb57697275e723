"""Jobs over a folder listing with file contents (the ``text_files`` table).

Every function takes a SparkSession and the folder that holds the input
tables, and returns a DataFrame.  Jobs that store tables write them under the
session's shared work folder (see :mod:`lexdex.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import line_count, unsafe_name_reason
from ..operators import approx
from ..operators.index import inverted_index as nest_postings
from ..operators import skew
from ..operators.index import MAX_BROADCAST_STOP_WORDS, remove_stop_words, remove_words
from ..operators.text import corpus_token_positions, number_lines as split_lines, token_positions as locate_tokens
from ..operators.text import tokenize as cut_tokens
from ..operators.vocabulary import Vocabulary, most_frequent, stop_count, word_count
from ..operators import vocabulary as vocab_ops
from ..plans.build import build_index as store_index
from ..plans.build import index_parts, index_parts_of
from ..session import work_dir
from ..sources import tables

LARGEST_LISTS = 100


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files of the listing: file_id, path, file_name, text, size_bytes."""
    files = tables.text_files(spark, tables_dir)
    return files.select("file_id", "path", "file_name", "text", "size_bytes")


def corpus(spark: SparkSession, tables_dir: str, name_by: str = "file_name") -> DataFrame:
    """(file_id, path, doc, text) with doc = base name (default) or full path."""
    files = listing(spark, tables_dir)
    files = tables.spread(files, "file_id", scan=tables.read_table(spark, tables_dir, "text_files"))
    return files.select("file_id", "path", F.col(name_by).alias("doc"), "text")


def vocabulary(spark: SparkSession, tables_dir: str) -> Vocabulary:
    return Vocabulary.of(word_count(cut_tokens(corpus(spark, tables_dir), keep=())))


# ------------------------------------------------------------------ reading


def read_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file: file_id, path, doc (the base name, untouched) and the whole text."""
    return corpus(spark, tables_dir).select("file_id", "path", "doc", "text")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines numbered from 0 per file: file_id, doc, line_no, line."""
    return split_lines(corpus(spark, tables_dir), keep=("file_id", "doc"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens: file_id, doc, word."""
    return cut_tokens(corpus(spark, tables_dir), keep=("file_id", "doc"))


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with 0-based line and 1-based position: file_id, doc, line_no, pos, word."""
    lines = split_lines(corpus(spark, tables_dir), keep=("file_id", "doc"))
    return locate_tokens(lines, keep=("file_id", "doc", "line_no")).select("file_id", "doc", "line_no", "pos", "word")


# --------------------------------------------------------------- vocabulary


def vocabulary_size(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Exact token count, distinct words and the stop-list size at ``percent``."""
    return vocab_ops.vocabulary_size(vocabulary(spark, tables_dir), percent)


def sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary ranked by freq descending, then word: rank, word, freq."""
    return vocab_ops.sort_by_frequency(vocabulary(spark, tables_dir))


def stop_words_at_percent(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """The first floor(V * percent / 100) ranked words: rank, word, freq, stop_count."""
    return vocab_ops.stop_words_at_percent(vocabulary(spark, tables_dir), percent)


def stop_list_boundary(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Cutoff frequency and the equally frequent words stopped and indexed."""
    return vocab_ops.stop_list_boundary(vocabulary(spark, tables_dir), percent)


def stop_rate_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-list and index size for every integer stop rate 0..100."""
    return vocab_ops.stop_rate_sweep(vocabulary(spark, tables_dir))


# -------------------------------------------------------------------- index


def build_index(spark: SparkSession, tables_dir: str, percent: int = 1, out_dir: str | None = None) -> DataFrame:
    """Build and store the index of the listing (doc = base name); return the stored postings."""
    out = out_dir or work_dir(spark, "build_index")
    return store_index(corpus(spark, tables_dir).select("doc", "text"), out, percent).postings


def build_index_full_paths(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`build_index`, naming each document by its full path."""
    out = out_dir or work_dir(spark, "build_index_full_paths")
    return store_index(corpus(spark, tables_dir, name_by="path").select("doc", "text"), out, 1).postings


def postings(spark: SparkSession, tables_dir: str, percent: int = 1, name_by: str = "file_name") -> DataFrame:
    """Postings of the listing as a plan, without storing the build."""
    return index_parts(corpus(spark, tables_dir, name_by).select("doc", "text"), percent).postings


def stop_list(docs: DataFrame, percent: int = 1) -> tuple[int, DataFrame]:
    """Size of the stop list of a corpus, and its words with rank and frequency."""
    vocab = Vocabulary.of(word_count(cut_tokens(docs, keep=())))
    return stop_count(vocab.vocab_size, percent), vocab.stop_words(percent)


def files_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, text) with every listed file a document of its own: doc is a struct of file_id and name."""
    return corpus(spark, tables_dir).select(F.struct("file_id", F.col("doc").alias("name")).alias("doc"), "text")


def occurrences_of_asked_words(spark: SparkSession, tables_dir: str, percent: int = 1):
    """A postings source for hit counts: (word, doc) of every indexed occurrence of the asked words.

    Counting hits and documents needs neither line numbers nor positions, so
    the occurrences come from the whole-text tokenizer (the word-count pass),
    cut down to the asked words map-side and stripped of stop words; no text
    is split into lines.
    """
    docs = corpus(spark, tables_dir).select("doc", "text")
    k, stop = stop_list(docs, percent)

    def occurrences(keys: skew.KeyCounts) -> DataFrame:
        asked = skew.restrict_to_keys(cut_tokens(docs, keep=("doc",)), keys)
        return remove_stop_words(asked, stop, k)

    return occurrences


def postings_of_term(spark: SparkSession, tables_dir: str, term: str, percent: int = 1) -> DataFrame:
    """Postings of the listing that can hold ``lower(term)``, as a plan.

    Word counts and the stop list still come from every document.  The
    positions pass only splits and tokenizes documents whose lower-cased text
    contains the word: a token is a piece of its lower-cased line, and a line
    lower-cases the same alone as inside its text, because line ends are not
    letters.
    """
    docs = corpus(spark, tables_dir).select("doc", "text")
    word = F.lower(F.lit(term))
    holding = docs.where((word != F.lit("")) & (F.instr(F.lower("text"), word) > 0))
    return index_parts_of(cut_tokens(docs, keep=()), corpus_token_positions(holding, keep=("doc",)), percent).postings


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per indexed word with its sorted posting list: word, postings, n_postings."""
    return nest_postings(postings(spark, tables_dir))


def largest_posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 longest posting lists: rank, word, n_postings, n_docs.

    Stop words are removed whole, so an indexed word's posting count is its
    frequency, and the longest lists are the words ranked just after the stop
    list.  They come from the word counts; only their own postings are read
    again, to count their documents, so no table of all posting lists is built.
    """
    docs = corpus(spark, tables_dir).select("doc", "text")
    parts = index_parts(docs, 1)
    k = parts.stop_count
    top = most_frequent(parts.vocab.word_counts, k + LARGEST_LISTS, parts.vocab.vocab_size).where(F.col("rank") > k)
    # At most LARGEST_LISTS words: both sides of these joins are bounded.
    n_docs = (
        parts.postings.join(F.broadcast(top.select("word")), "word", "left_semi")
        .groupBy("word")
        .agg(F.countDistinct("doc").alias("n_docs"))
    )
    return top.join(F.broadcast(n_docs), "word").select(
        (F.col("rank") - F.lit(k)).cast("bigint").alias("rank"),
        "word",
        F.col("freq").cast("bigint").alias("n_postings"),
        F.col("n_docs").cast("bigint"),
    )


def corpus_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of a build: documents, lines, tokens, vocabulary, stop words, postings, cutoff words."""
    docs = corpus(spark, tables_dir)
    totals = docs.agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum(line_count("text")).alias("n_lines"),
    ).first()
    parts = index_parts(docs.select("doc", "text"), 1)
    vocab, k = parts.vocab, parts.stop_count
    head = most_frequent(vocab.word_counts, k + 1, vocab.vocab_size)
    by_rank = {r["rank"]: r for r in head.where(F.col("rank").isin(1, k, k + 1)).collect()}
    top = by_rank.get(1)
    row = (
        int(totals["n_documents"]),
        int(totals["n_lines"] or 0),
        vocab.n_tokens,
        vocab.vocab_size,
        k,
        vocab.n_tokens - parts.n_stopped_tokens,
        top["word"] if top else None,
        int(top["freq"]) if top else None,
        by_rank[k]["word"] if k > 0 else None,
        by_rank[k + 1]["word"] if (k + 1) in by_rank else None,
    )
    schema = (
        "n_documents bigint, n_lines bigint, n_tokens bigint, vocab_size bigint, n_stop_words bigint, "
        "n_postings bigint, top_word string, top_freq bigint, last_stop_word string, first_indexed_word string"
    )
    return spark.createDataFrame([row], schema)


def index_build_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check a stored build (doc = path) against an independent recount of the corpus."""
    out = out_dir or work_dir(spark, "index_build_audit")
    docs = corpus(spark, tables_dir, name_by="path").select("doc", "text")
    built = store_index(docs, out, 1)
    # The stop list is the set of hottest words: broadcast while its size allows.
    stop = built.stop_words.select("word", F.lit(1).alias("stopped"))
    stop = F.broadcast(stop) if built.stop_count <= MAX_BROADCAST_STOP_WORDS else stop
    tokens = corpus_token_positions(docs, keep=("doc",))
    token_row = tokens.join(stop, "word", "left").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count("stopped").alias("stopped")
    ).first()
    posting_row = built.postings.join(stop, "word", "left").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count("stopped").alias("stop_indexed")
    ).first()
    distinct_coords = built.postings.select("doc", "line_no", "pos").distinct().count()
    sum_freq = int(built.word_counts.agg(F.sum("freq")).first()[0] or 0)
    n_tokens, stopped = int(token_row["n_tokens"]), int(token_row["stopped"])
    n_postings, stop_indexed = int(posting_row["n_postings"]), int(posting_row["stop_indexed"])
    dup = n_postings - distinct_coords
    ok = sum_freq == n_tokens and n_postings + stopped == n_tokens and stop_indexed == 0 and dup == 0
    schema = (
        "n_tokens bigint, sum_freq bigint, n_postings bigint, stopped_tokens bigint, "
        "stop_words_indexed bigint, duplicate_coordinates bigint, ok boolean"
    )
    return spark.createDataFrame([(n_tokens, sum_freq, n_postings, stopped, stop_indexed, dup, ok)], schema)


# ------------------------------------------------------------ listing checks


def validate_text_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files that can't be read, are empty, or whose recorded size disagrees with the text.

    The problems are stored as a quarantine table that a build can anti-join.
    """
    files = listing(spark, tables_dir)
    problem = (
        F.when(F.col("text").isNull(), F.lit("unreadable"))
        .when(F.col("text") == F.lit(""), F.lit("empty"))
        .when(
            F.col("size_bytes").isNotNull() & (F.col("size_bytes") != F.octet_length("text")),
            F.lit("size_mismatch"),
        )
    )
    found = files.select("file_id", "path", problem.alias("problem")).where(F.col("problem").isNotNull())
    out = out_dir or work_dir(spark, "validate_text_files")
    found.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def colliding_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names held by two or more paths: doc, n_files, paths (sorted)."""
    files = listing(spark, tables_dir).select("file_name", "path")
    return (
        files.groupBy(F.col("file_name").alias("doc"))
        .agg(F.sort_array(F.collect_set("path")).alias("paths"))
        .withColumn("n_files", F.size("paths").cast("bigint"))
        .where(F.col("n_files") >= 2)
        .select("doc", "n_files", "paths")
    )


def unexportable_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose name holds ';', tab, CR or LF, with the first reason found."""
    files = listing(spark, tables_dir)
    return (
        files.select("file_id", "path", F.col("file_name").alias("doc"), unsafe_name_reason("file_name").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ------------------------------------------------------------------- approx


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count and an estimated vocabulary size (HyperLogLog++)."""
    return approx.vocabulary_estimate(cut_tokens(corpus(spark, tables_dir), keep=()))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words with estimated counts, from mergeable frequent-item sketches."""
    return approx.top_words(cut_tokens(corpus(spark, tables_dir), keep=()))


def approx_posting_list_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of posting-list length (exact maximum).

    Stop words are removed whole, so an indexed word's posting-list length is
    its frequency: the lengths are the word counts without the stop list, and
    no posting is built or counted.
    """
    vocab = vocabulary(spark, tables_dir)
    k = stop_count(vocab.vocab_size, 1)
    lengths = remove_words(vocab.word_counts, vocab.stop_words(1), k)
    return approx.length_quantiles(lengths.select(F.col("freq").alias("n_postings")))
