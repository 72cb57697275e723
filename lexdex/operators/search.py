"""Keyword search over a postings table, for one term or a whole table of requests.

Matching is that of a one-word lookup: the query is lower-cased as
corpus text is, but neither trimmed nor split, and must equal an indexed word.
Stop words and unknown words give the same empty answer.  Multi-word queries
are tokenized like corpus text and combined under a mode: ``any`` returns the
postings of every query word, ``all`` keeps only hits in documents that hold
every query word.

Every job first counts requests per asked word (a partial aggregate).  The
postings are then cut down to the asked words map-side, before any shuffle,
so the join never moves the postings of words nobody asked for.  A word whose
requests and postings together make very many hits is split across several
tasks (:mod:`lexdex.operators.skew`), and per-word work (posting-list
formatting, counting) is done once per distinct word, never once per request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.postings import posting, report_lines
from ..functions.text import lower_text, normalized_mode, tokens_of
from ..session import checkpointed, scratch_dir
from . import skew
from .ranking import with_global_rank

HIT_COLUMNS = ["request_id", "word", "doc", "line_no", "pos"]


def search_term(postings: DataFrame, term: str) -> DataFrame:
    """Every posting of ``lower(term)``; the folded literal reaches the Parquet scan."""
    return postings.where(F.col("word") == F.lower(F.lit(term))).select("word", "doc", "line_no", "pos")


def one_word_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, query, word) and ``keep``: the query lower-cased, untrimmed; word null when nothing can match."""
    word = lower_text("query")
    return requests.select("request_id", "query", F.when(word != F.lit(""), word).alias("word"), *keep)


#: Postings to search: a table, or a function giving the postings of the asked
#: words (for a source that can cut them down before decoding them).
PostingsSource = DataFrame | Callable[[skew.KeyCounts], DataFrame]


def asked_postings(postings: PostingsSource, asked: DataFrame, rows_per_task: int | None) -> tuple[skew.KeyCounts, DataFrame]:
    """Requests per asked word, and the postings of the asked words only.

    Returns (keys, needed): ``keys`` counts the rows of ``asked`` per non-null
    word; ``needed`` holds the postings whose word was asked.
    """
    keys = skew.count_keys(asked, "word", rows_per_task)
    if callable(postings):
        return keys, postings(keys)
    return keys, skew.restrict_to_keys(postings, keys)


def _hits(asked: DataFrame, needed: DataFrame, keys: skew.KeyCounts, rows_per_task: int | None) -> DataFrame:
    """Every row of ``asked`` with each posting of its word."""
    return skew.product_join(asked, needed, "word", ["request_id"], [c for c in needed.columns if c != "word"], keys, rows_per_task)


def search_batch(postings: PostingsSource, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """One row per request and matching posting: request_id, word, doc, line_no, pos.

    The postings of the asked words are stored first; every one of them is in
    the result at least once, so that is never more than the result itself.
    """
    asked = one_word_requests(requests).where(F.col("word").isNotNull()).select("request_id", "word")
    keys, needed = asked_postings(postings, asked, rows_per_task)
    return _hits(asked, checkpointed(needed), keys, rows_per_task).select(*HIT_COLUMNS)


def hit_summary(postings: PostingsSource, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(request_id, query, n_results, n_docs, found) for every request.

    A one-word request's hits are exactly its word's postings, so counts are
    taken once per asked word and joined to the requests.
    """
    asked = one_word_requests(requests)
    keys, needed = asked_postings(postings, asked, rows_per_task)
    sizes = needed.groupBy("word").agg(F.count(F.lit(1)).alias("n_results"), F.countDistinct("doc").alias("n_docs"))
    joined = skew.lookup_join(asked, sizes, "word", "left", F.col("request_id"), keys)
    return joined.select(
        "request_id",
        "query",
        F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results"),
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        (F.coalesce("n_results", F.lit(0)) > 0).alias("found"),
    )


def report_text(query, n_results, block):
    """The result text: heading, one 'doc,line,pos' line per hit and the count, or '404 Not Found!'."""
    heading = F.concat(F.lit("Results for "), F.coalesce(query, F.lit("null")), F.lit(":\n\n"))
    body = F.when(
        n_results > 0,
        F.concat(block, F.lit("\nAbout "), n_results.cast("string"), F.lit(" results,")),
    ).otherwise(F.lit("404 Not Found!"))
    return F.concat(heading, body)


#: Bytes of different posting lists whose reports one task puts out.  A Parquet
#: writer keeps each text once as long as a file's different texts stay under 1 MB;
#: the rest of that is for queries that spell the same word differently.
LIST_BYTES_PER_TASK = 128 * 1024

#: Most tasks that reports are dealt to for the sake of smaller files.
MAX_REPORT_TASKS = 50_000


def search_reports(postings: PostingsSource, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(request_id, n_results, report) for every request.

    Each asked word's sorted posting list is formatted once and shared by all
    requests for that word.  Reports of one word come out together and few words
    share a task, so that stored reports grow with the lists and not with the
    requests times their hits.
    """
    asked = one_word_requests(requests)
    keys, needed = asked_postings(postings, asked, rows_per_task)
    lists = (
        needed.groupBy("word")
        .agg(F.sort_array(F.collect_list(posting())).alias("hits"))
        .select("word", F.size("hits").cast("bigint").alias("n"), report_lines(F.col("hits")).alias("block"))
    )
    n_tasks = 0
    if keys.n_keys > 1:  # a lookup of one word needs no dealing
        path = scratch_dir(lists.sparkSession, "posting-lists")
        lists.write.parquet(path)
        lists = lists.sparkSession.read.schema(lists.schema).parquet(path)
        n_bytes = lists.agg(F.sum(F.octet_length("block").cast("bigint"))).first()[0] or 0
        n_tasks = min(MAX_REPORT_TASKS, -(-n_bytes // LIST_BYTES_PER_TASK))
    joined = skew.skew_join(asked.where(F.col("word").isNotNull()), lists, "word", "left", F.col("request_id"), keys, n_tasks)
    joined = joined.unionByName(asked.where(F.col("word").isNull()), allowMissingColumns=True)
    joined = joined.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return joined.select(
        "request_id", F.col("n").alias("n_results"), report_text(F.col("query"), F.col("n"), F.col("block")).alias("report")
    )


def multi_word_requests(requests: DataFrame) -> DataFrame:
    """(request_id, mode_used, words): distinct query tokens, empty for a null query."""
    words = F.coalesce(F.array_distinct(tokens_of("query")), F.array().cast("array<string>"))
    return requests.select("request_id", normalized_mode("mode").alias("mode_used"), words.alias("words"))


def search_multi_word(postings: PostingsSource, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(request_id, mode_used, word, doc, line_no, pos) under each request's mode.

    Hits of 'any' requests, and of requests for one word, go straight to the
    result.  For the others, the documents that hold every query word are found
    from distinct (word, document) pairs, and only their postings are looked up.
    So every request's words meet the index once, and postings are counted once.
    """
    terms = multi_word_requests(requests).select(
        "request_id", "mode_used", F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    keys, needed = asked_postings(postings, terms, rows_per_task)
    needed = checkpointed(needed)
    hot = skew.hot_products(needed, keys, rows_per_task)
    every_word = (F.col("mode_used") == "all") & (F.col("n_words") > 1)
    places = [c for c in needed.columns if c != "word"]
    loose = skew.product_join(terms.where(~every_word), needed, "word", ["request_id"], places, keys, hot_keys=hot)
    # A request with a word that no document holds is over before any list is read.
    strict = terms.where(every_word)
    known = strict.join(needed.select("word").distinct(), "word").groupBy("request_id", "n_words").count().where(F.col("count") == F.col("n_words"))
    strict = strict.join(known, "request_id", "left_semi")
    holding = needed.select("word", "doc").distinct()
    pairs = skew.product_join(strict, holding, "word", ["request_id"], ["doc"], keys, hot_keys=hot)
    complete = pairs.groupBy("request_id", "mode_used", "n_words", "doc").agg(F.collect_list("word").alias("words"))
    complete = complete.where(F.size("words") == F.col("n_words")).select("request_id", "mode_used", "doc", F.explode("words").alias("word"))
    # A source of bare occurrences (word, doc) gives hits without coordinates.
    columns = ["request_id", "mode_used", "word", "doc", *[c for c in ("line_no", "pos") if c in needed.columns]]
    return loose.select(*columns).unionByName(complete.join(needed, ["word", "doc"]).select(*columns))


def questions(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests with their question, and every question's words.

    Requests for the same words under the same mode ask one question.  Returns
    (request_id, mode_used, n_words, question), and (question, every, n_words, word),
    checkpointed, where ``every`` tells whether a document must hold all words.
    """
    every = (F.col("mode_used") == "all") & (F.size("words") > 1)
    asked = multi_word_requests(requests).select("request_id", "mode_used", every.alias("every"), F.array_sort("words").alias("words"))
    asked = asked.withColumn("question", F.md5(F.concat_ws(" ", F.col("every").cast("string"), "words")))
    distinct = asked.groupBy("question").agg(F.first("every").alias("every"), F.first("words").alias("words"))
    terms = distinct.select("question", "every", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    return asked.select("request_id", "mode_used", F.size("words").alias("n_words"), "question"), checkpointed(terms)


def _counts_of_any(terms: DataFrame, holding: DataFrame) -> DataFrame:
    """(question, n_results, n_docs) of questions that any word answers.

    A word's documents are a few sets of bits, one for every 32,768 documents, so
    documents that hold several words are told apart without listing any.
    """
    own = holding.join(terms.select("word"), "word", "left_semi")
    sets = own.groupBy("word", F.bitmap_bucket_number("doc").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc")).alias("docs"), F.sum("times").alias("times")
    )
    parts = terms.join(sets, "word").groupBy("question", "part").agg(F.bitmap_or_agg("docs").alias("docs"), F.sum("times").alias("times"))
    return parts.groupBy("question").agg(F.sum("times").alias("n_results"), F.sum(F.bitmap_count("docs")).alias("n_docs"))


def _counts_of_every(terms: DataFrame, holding: DataFrame, rows_per_task: int | None) -> DataFrame:
    """(question, n_results, n_docs) of questions that need every word: documents of the rarest one are looked up for the others."""
    known = terms.join(holding.groupBy("word").agg(F.count(F.lit(1)).alias("n_holding")), "word")
    question = Window.partitionBy("question")
    known = known.withColumn("n_known", F.count(F.lit(1)).over(question)).where(F.col("n_known") == F.col("n_words"))
    known = checkpointed(known.withColumn("nth", F.row_number().over(question.orderBy("n_holding", "word"))))
    rarest = known.where(F.col("nth") == 1).select("question", "word")
    first = skew.product_join(rarest, holding, "word", ["question"], ["doc"], skew.count_keys(rarest, "word"), rows_per_task)
    first = first.select("question", "doc", F.col("times").alias("first"))
    others = known.where(F.col("nth") > 1).select("question", "n_words", "word")
    rest = first.join(others, "question").join(holding, ["word", "doc"])
    whole = rest.groupBy("question", "doc", "n_words").agg((F.first("first") + F.sum("times")).alias("times"), F.count(F.lit(1)).alias("n_others"))
    whole = whole.where(F.col("n_others") == F.col("n_words") - 1)
    return whole.groupBy("question").agg(F.sum("times").alias("n_results"), F.count(F.lit(1)).alias("n_docs"))


def multi_word_summary(postings: PostingsSource, requests: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(request_id, mode_used, n_words, n_results, n_docs, found) for every request.

    Only hits and documents are counted, so ``postings`` may be a source of
    bare occurrences (word, doc).  Counts are taken once per question, from how
    often a word stands in a document, and no hit of a request is ever listed.
    """
    base, terms = questions(requests)
    _, needed = asked_postings(postings, terms, rows_per_task)
    holding = checkpointed(needed.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("times")))
    names = checkpointed(holding.select("doc").distinct())
    numbered = with_global_rank(names, [F.col("doc")], names.count(), "number")
    holding = checkpointed(holding.join(numbered, "doc").select("word", F.col("number").alias("doc"), "times"))
    counts = _counts_of_any(terms.where(~F.col("every")), holding).unionByName(_counts_of_every(terms.where("every"), holding, rows_per_task))
    return skew.skew_join(base, counts, "question", "left", F.col("request_id")).select(
        "request_id",
        "mode_used",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results"),
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        (F.coalesce("n_results", F.lit(0)) > 0).alias("found"),
    )


def zero_result_queries(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Unanswered query texts grouped case-insensitively (not trimmed)."""
    missed = summary.where(~F.col("found")).select("request_id").join(requests, "request_id")
    return missed.groupBy(lower_text("query").alias("normalized")).agg(
        F.countDistinct("request_id").alias("n_requests"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


#: Words reported per day by :func:`hot_words_per_day`.
HOT_WORDS_PER_DAY = 10

#: Groups a day's distinct words are split into for the first top-k stage, so
#: no task ranks a whole day's vocabulary.
TOP_K_BUCKETS = 64


def hot_words_per_day(requests: DataFrame, k: int = HOT_WORDS_PER_DAY) -> DataFrame:
    """(day, rank, word, n_requests, share): the ``k`` most asked words of each UTC day.

    A request asks the word its query lower-cases to (untrimmed, as in a
    one-word lookup); null and empty queries ask nothing but count in the
    day's total, which ``share`` divides by.  Ties rank by word.  Counts
    aggregate map-side, so a hot word costs one partial count per task; the
    top ``k`` is taken first inside hash buckets of each day's words and then
    over the at most ``k * TOP_K_BUCKETS`` survivors of each day.
    """
    word = lower_text("query")
    day = F.date_from_unix_date(F.floor(F.unix_micros("issued_at") / F.lit(86_400_000_000)).cast("int"))
    asked = requests.select(day.alias("day"), F.when(word != F.lit(""), word).alias("word"))
    totals = asked.groupBy("day").agg(F.count(F.lit(1)).alias("n_day"))
    counts = asked.where(F.col("word").isNotNull()).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_requests"))
    order = [F.col("n_requests").desc(), F.col("word").asc()]
    in_bucket = Window.partitionBy("day", "bucket").orderBy(*order)
    survivors = (
        counts.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(TOP_K_BUCKETS)))
        .withColumn("r", F.row_number().over(in_bucket))
        .where(F.col("r") <= k)
    )
    in_day = Window.partitionBy("day").orderBy(*order)
    top = survivors.withColumn("rank", F.row_number().over(in_day).cast("bigint")).where(F.col("rank") <= k)
    # One row per calendar day of the log: a bounded table.
    return top.join(F.broadcast(totals), "day").select(
        "day", "rank", "word", F.col("n_requests").cast("bigint"), (F.col("n_requests") / F.col("n_day")).alias("share")
    )
