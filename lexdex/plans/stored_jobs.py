"""The three stored jobs and the jobs over stored text outputs.

A text index is built by three jobs that hand over text files: word counts
(``word<TAB>count``), a stop list (``count<TAB>word``) and the index
(``word<TAB>doc,line,pos;...``).  These jobs write and read those formats, so
existing outputs stay usable, and load them into typed tables for search.

Stored outputs are given as tables of their lines (part_file, line_no, line);
:mod:`lexdex.sources.text_folders` reads a real output folder into that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.postings import line_value, line_word
from ..functions.text import tokens_of, unsafe_name_reason
from ..operators import index as index_ops
from ..operators import search, skew
from ..operators import stored
from ..operators.text import corpus_token_positions, token_positions, tokenize
from ..operators.vocabulary import Vocabulary, most_frequent, stop_count, word_count
from ..session import checkpointed, work_dir
from ..sources import tables
from ..sources.text_folders import read_stored_lines, read_stored_text, read_text_folder, read_text_folder_lines, write_lines
from .build import index_parts, index_parts_of
from .corpus_jobs import corpus
from .search_jobs import requests

#: Word looked up by :func:`search_word` when none is given.
DEFAULT_WORD = "Daenest"


# ------------------------------------------------------------- text writers


def write_word_counts(word_counts: DataFrame, path: str) -> None:
    """Store word<TAB>count lines in word order."""
    line = F.concat_ws("\t", F.col("word"), F.col("freq").cast("string"))
    write_lines(word_counts, line, path, [F.col("word")])


def write_stop_words(stop_words: DataFrame, path: str) -> None:
    """Store count<TAB>word lines, most frequent first (stop_words has a rank)."""
    line = F.concat_ws("\t", F.col("freq").cast("string"), F.col("word"))
    write_lines(stop_words, line, path, [F.col("rank")])


def write_text_index(postings: DataFrame, path: str) -> DataFrame:
    """Store word<TAB>doc,line,pos;... lines in word order; return the withheld documents.

    Documents whose names hold ';', tab, CR or LF would corrupt the format, so
    their postings are left out of the text and the names are reported.
    """
    safe = postings.where(unsafe_name_reason("doc").isNull())
    encoded = index_ops.encode_postings(index_ops.inverted_index(safe))
    write_lines(encoded, F.concat_ws("\t", "word", "postings_text"), path, [F.col("word")])
    return withheld_documents(postings)


def withheld_documents(postings: DataFrame) -> DataFrame:
    return (
        postings.select("doc").distinct()
        .select("doc", unsafe_name_reason("doc").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def text_index(postings: DataFrame) -> DataFrame:
    """(word, postings_text, n_postings) of the exportable postings, repeats kept."""
    safe = postings.where(unsafe_name_reason("doc").isNull())
    return index_ops.encode_postings(index_ops.inverted_index(safe))


# ------------------------------------------------------------ stored inputs


def word_count_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.read_word_counts(tables.stored_lines(spark, tables_dir, "count_lines"))


def read_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored word counts as (part_file, line_no, word, freq); fails on a non-integer count."""
    return word_count_entries(spark, tables_dir)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored stop list as (part_file, line_no, word, freq); fails on a line without a word."""
    return stored.read_stop_words(tables.stored_lines(spark, tables_dir, "stop_lines"))


def index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stored_lines(spark, tables_dir, "index_lines")


def load_text_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated postings of a stored text index; rejects stored beside them."""
    lines = index_lines(spark, tables_dir)
    out = out_dir or work_dir(spark, "load_text_index")
    index_ops.index_rejects(lines).write.parquet(f"{out}/rejects")
    index_ops.decode_postings(lines).write.parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings")


def index_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line and entry of a stored text index."""
    return index_ops.index_rejects(index_lines(spark, tables_dir))


def merge_index_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored word: sorted distinct postings, their number and documents."""
    return index_ops.merge_index_parts(index_ops.decode_postings(index_lines(spark, tables_dir)))


def compact_text_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite a stored text index: one line per word, sorted, de-duplicated; rejects beside it."""
    lines = index_lines(spark, tables_dir)
    out = out_dir or work_dir(spark, "compact_text_index")
    compact = index_ops.compact_text_index(index_ops.decode_postings(lines))
    write_lines(compact, F.concat_ws("\t", "word", "postings_text"), f"{out}/index", [F.col("word")])
    index_ops.index_rejects(lines).write.parquet(f"{out}/rejects")
    # Document names may hold a tab or a CR, so only LF ends a line and only the first tab ends the word.
    stored_index = read_stored_text(spark, f"{out}/index", line_end="\n")
    return stored_index.select(
        line_word("line").alias("word"),
        line_value("line").alias("postings_text"),
    ).withColumn("n_postings", (F.size(F.split("postings_text", ";", -1)) - 1).cast("bigint"))


# ------------------------------------------------------ stored-index search


def postings_of_asked_words(lines: DataFrame):
    """A postings source for search: decodes only the stored lines of the asked words.

    The lines are cut down by the word before their first tab (a broadcast
    semi-join while the asked words are bounded), so the index is never
    decoded whole to answer a log of requests.
    """

    def postings(keys: skew.KeyCounts) -> DataFrame:
        keyed = lines.withColumn("word", line_word("line"))
        return index_ops.decode_postings(skew.restrict_to_keys(keyed, keys).drop("word"))

    return postings


def search_log_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged one-word request answered from the stored text index."""
    lines = index_lines(spark, tables_dir)
    return search.search_batch(postings_of_asked_words(lines), requests(spark, tables_dir))


def search_log_reports_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result text of every logged request, answered from the stored index."""
    lines = index_lines(spark, tables_dir)
    return search.search_reports(postings_of_asked_words(lines), requests(spark, tables_dir))


def search_log_multi_word_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-word requests answered from the stored text index under their mode."""
    lines = index_lines(spark, tables_dir)
    return search.search_multi_word(postings_of_asked_words(lines), requests(spark, tables_dir))


def search_word_in(postings: DataFrame, term: str) -> DataFrame:
    """One row: the term as typed, its report and its number of results."""
    spark = postings.sparkSession
    asked = spark.createDataFrame([(0, term)], "request_id bigint, query string")
    return search.search_reports(postings, asked).select(
        F.lit(term).alias("query"), "report", "n_results"
    )


def lines_of_word(lines: DataFrame, term: str) -> DataFrame:
    """Stored index lines whose word is ``lower(term)``, before any line is decoded.

    The prefix test is a constant string prefix, which a Parquet scan can use
    to skip row groups; the exact test on the text before the first tab
    follows.
    """
    word = F.lower(F.lit(term))
    return lines.where(F.col("line").startswith(F.concat(word, F.lit("\t"))) & (line_word("line") == word))


def search_word(spark: SparkSession, tables_dir: str, term: str = DEFAULT_WORD) -> DataFrame:
    """Command-line lookup of one word in the stored text index (index_lines)."""
    return search_word_in(index_ops.decode_postings(lines_of_word(index_lines(spark, tables_dir), term)), term)


def search_word_in_folder(spark: SparkSession, index_folder: str, term: str) -> DataFrame:
    """Command-line lookup of one word in a stored text index folder; a missing folder raises."""
    lines = lines_of_word(read_stored_text(spark, index_folder), term)
    return search_word_in(index_ops.decode_postings(lines), term)


# ------------------------------------------------------------ stored jobs


def count_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First job: count every word of the text files; store word<TAB>count text in word order."""
    out = out_dir or work_dir(spark, "count_words_job")
    counts = word_count(tokenize(corpus(spark, tables_dir), keep=()))
    write_word_counts(counts, f"{out}/word_counts")
    entries = stored.read_word_counts(read_stored_lines(spark, f"{out}/word_counts"))
    return entries.select(
        "word", "freq", F.concat_ws("\t", F.col("word"), F.col("freq").cast("string")).alias("line")
    )


def stop_words_from_entries(entries: DataFrame, percent: int = 1) -> DataFrame:
    """(rank, word, freq) of the first floor(V * percent / 100) stored count entries."""
    vocab = Vocabulary.of(entries.select("word", "freq"))
    k = stop_count(vocab.vocab_size, percent)
    return most_frequent(vocab.word_counts, k, vocab.vocab_size)


def stop_words_job(spark: SparkSession, tables_dir: str, percent: int = 1, out_dir: str | None = None) -> DataFrame:
    """Second job: the most frequent 1% of stored count entries, stored as count<TAB>word text."""
    out = out_dir or work_dir(spark, "stop_words_job")
    stop = stop_words_from_entries(word_count_entries(spark, tables_dir), percent)
    write_stop_words(stop, f"{out}/stop_words")
    return stop.select("rank", "word", "freq", F.concat_ws("\t", F.col("freq").cast("string"), "word").alias("line"))


def stop_list_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in exactly one of the stored stop list and the one the stored counts imply."""
    entries = word_count_entries(spark, tables_dir)
    expected = stop_words_from_entries(entries).select("word").distinct()
    stored_stop = read_stop_words(spark, tables_dir).groupBy("word").agg(F.max("freq").alias("stored_freq"))
    counted = entries.groupBy("word").agg(F.max("freq").alias("counted_freq"))
    missing = expected.join(stored_stop, "word", "left_anti").withColumn("side", F.lit("missing"))
    extra = stored_stop.select("word").join(expected, "word", "left_anti").withColumn("side", F.lit("extra"))
    return (
        missing.unionByName(extra)
        .join(stored_stop, "word", "left")
        .join(counted, "word", "left")
        .select("word", "side", F.col("stored_freq").cast("bigint"), F.col("counted_freq").cast("bigint"))
    )


def index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Third job: index every token not on the stored stop list; store the text index.

    Returns all postings; documents with unsafe names are withheld from the
    text form only and reported in ``withheld/``.
    """
    out = out_dir or work_dir(spark, "index_job")
    stop = checkpointed(read_stop_words(spark, tables_dir).groupBy("word").agg(F.max("freq").alias("freq")))
    docs = corpus(spark, tables_dir).select("doc", "text")
    postings = index_ops.remove_words(corpus_token_positions(docs, keep=("doc",)), stop, stop.count()).select(
        *index_ops.POSTING_COLUMNS
    )
    postings.write.parquet(f"{out}/postings")
    stored_postings_ = spark.read.parquet(f"{out}/postings")
    write_text_index(stored_postings_, f"{out}/index").write.parquet(f"{out}/withheld")
    return stored_postings_


def full_text_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: store counts, stop list and text index in a new output folder.

    Each run writes a folder of its own (or ``out_dir``, which must not hold
    outputs yet), so no earlier output is mixed in or removed.  Returns
    (word, postings_text, n_postings) as exported; documents with unsafe
    names are left out of the text and reported in ``withheld/``.
    """
    out = out_dir or work_dir(spark, "full_text_run")
    docs = corpus(spark, tables_dir).select("doc", "text")
    parts = index_parts(docs, 1)
    write_word_counts(parts.vocab.word_counts, f"{out}/word_counts")
    write_stop_words(parts.stop_words, f"{out}/stop_words")
    withheld = write_text_index(parts.postings, f"{out}/index")
    withheld.write.parquet(f"{out}/withheld")
    lines = read_stored_text(spark, f"{out}/index")
    return lines.select(
        F.substring_index("line", "\t", 1).alias("word"),
        F.substring_index("line", "\t", -1).alias("postings_text"),
    ).withColumn("n_postings", (F.size(F.split("postings_text", ";", -1)) - 1).cast("bigint"))


def search_word_folder(spark: SparkSession, tables_dir: str, term: str = "Graisfourn", out_dir: str | None = None) -> DataFrame:
    """Write the text outputs of the listing as :func:`full_text_run` does, then look one word up in the written index."""
    out = out_dir or work_dir(spark, "search_word_folder")
    full_text_run(spark, tables_dir, out)
    return search_word_in_folder(spark, f"{out}/index", term)


def full_text_run_folder(
    spark: SparkSession, input_folder: str, out_dir: str, percent: int = 1, line_mode: bool = False
) -> DataFrame:
    """Index a folder of text files into ``out_dir`` as the three text outputs.

    Writes ``word_counts/`` (word<TAB>count), ``stop_words/`` (count<TAB>word),
    ``index/`` (word<TAB>postings) and ``withheld/`` (documents left out of the
    text for unsafe names).  An output that already exists is never replaced:
    the job fails before writing it, so earlier results stay as they were.
    Returns the withheld documents.  With ``line_mode`` the files are read
    line by line in splits instead of whole, for files too large to hold in
    one row; the results are the same.
    """
    if line_mode:
        lines = read_text_folder_lines(spark, input_folder)
        count_tokens = lines.select(F.explode(tokens_of("line")).alias("word"))
        positions = token_positions(lines.select("doc", "line_no", "line"), keep=("doc", "line_no"))
        parts = index_parts_of(count_tokens, positions, percent)
    else:
        docs = read_text_folder(spark, input_folder).select("doc", "text")
        parts = index_parts(docs, percent)
    write_word_counts(parts.vocab.word_counts, f"{out_dir}/word_counts")
    write_stop_words(parts.stop_words, f"{out_dir}/stop_words")
    withheld = write_text_index(parts.postings, f"{out_dir}/index")
    withheld.write.parquet(f"{out_dir}/withheld")
    return spark.read.parquet(f"{out_dir}/withheld")
