"""Jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_global_rank
from ..session import scratch_dir, table_path
from ..sources.tables import read_located, read_table
from .fingerprints import fingerprint_text, fingerprints, likeness
from .hard_negatives import hard_negatives
from .hamming_search import nearest_codes, sign_code
from .language_model import train_language_model
from .length_histogram import length_histogram
from .mixing import mix_sources, smoothed_weights
from .near_duplicates import near_duplicate_classes
from .packing import pack, token_pieces
from .quality import train_quality
from .tokens import token_count, vocabulary_path, with_token_ids
from .toxicity import train_toxicity
from .url_filter import judge_urls
from .vectors import finite
from .whitening import whiten
from .word_bpe import with_decoded, with_word_ids, word_vocabulary_path
from .workers import import_from_here

SEQUENCE_TOKENS = 2048
END_ID = 0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    import_from_here(spark)
    return read_table(spark, tables_dir, name)


def _remainder(divisor: int) -> Column:
    """Part of the documents by a checksum of their id, to hold some out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, from a model that a fifth of the labels is held out from."""
    docs = _table(spark, tables_dir, "documents")
    model = train_toxicity(docs, _table(spark, tables_dir, "labels").where(_remainder(5) != 0))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, from a model that a quarter of the labels is held out from."""
    docs = _table(spark, tables_dir, "documents")
    model = train_quality(docs, _table(spark, tables_dir, "labels").where(_remainder(4) != 2))
    scored = docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    docs = with_token_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_path(), END_ID)
    pieces = token_pieces(docs, SEQUENCE_TOKENS).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, SEQUENCE_TOKENS)


#: Rules for hosts with their subdomains and the paths below: host, path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page by URL_RULES; pages that no rule fits are allowed."""
    listed = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("host", "path", "verdict"))]) for rule in URL_RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model that a seventh of the documents is held out from."""
    docs = _table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(_remainder(7) != 2))
    scores = docs.select("doc_id", (_remainder(7) == 2).alias("held_out"), model.score(F.col("text")).alias("s"))
    return scores.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: three-word shingles, 85 % in common."""
    classes = near_duplicate_classes(_table(spark, tables_dir, "documents"), shingle_words=3, threshold=0.85)
    return classes.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their 64 values, of every embedding whose id is divisible by 20."""
    codes = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding"), 64).alias("code"))
    return nearest_codes(codes, codes.where("id % 20 = 0"), 10)


def _with_next(docs: DataFrame) -> DataFrame:
    """Every row's ``text`` and ``edited``, in which the begin of the next row's text replaces the last quarter.

    ``row`` tells rows apart; rows follow each other by ``doc_id``, null first, then by ``row``.
    Both joins take the same columns of ``texts`` by ``row``, so texts are shuffled once for both.
    """
    texts = docs.select("row", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.select("row", "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    ids = with_global_rank(ids, [F.col("doc_id"), F.col("row")], docs.count())
    after = ids.select(F.col("row").alias("next_row"), (F.col("rank") - 1).alias("rank"))
    first = after.where("rank = 0").select("next_row", F.lit(ids.count()).cast("long").alias("rank"))
    follows = ids.join(after.where("rank > 0").union(first), "rank").select(F.col("row").alias("of"), "next_row", "doc_id", "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("taken"))
    begins = texts.join(follows, F.col("row") == F.col("next_row")).select("of", "next_row", "doc_id", "n_chars", "taken", F.substring("text", F.lit(1), F.col("taken")).alias("begin"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.col("taken")).cast("int"))
    return texts.join(begins, F.col("row") == F.col("of")).select("row", "next_row", "doc_id", "n_chars", "text", F.concat(kept, "begin").alias("edited"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike it is to that and to the next document.

    Each stored row is a document of its own, also where ids are null or repeated.
    """
    docs = read_located(spark, table_path(tables_dir, "documents"))
    place = F.struct(F.xxhash64("__row_location.file").alias("file"), F.col("__row_location.row").alias("number"))
    edited = _with_next(docs.select(place.alias("row"), "doc_id", "text")).withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    versions = F.inline(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    keys = ["row", "next_row", "doc_id", "n_chars", "edited_sha256"]
    path = scratch_dir(spark, "fingerprints")
    fingerprints(edited.select(*keys, versions), [*keys, "version"]).write.parquet(path)
    found = spark.read.parquet(path)
    own = found.where("version = 0").select(*keys, F.col("vector").alias("own"), F.col("n_pairs").alias("n_own"))
    changed = found.where("version = 1").select("row", F.col("vector").alias("changed"), F.col("n_pairs").alias("n_changed"))
    following = own.select(F.col("row").alias("next_row"), F.col("own").alias("following"), F.col("n_own").alias("n_following"))
    return (
        own.join(changed, "row")
        .join(following, "next_row")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint_text(F.col("own")).alias("fingerprint"),
            fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("n_own"), F.col("changed"), F.col("n_changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("n_own"), F.col("following"), F.col("n_following")).alias("near_next"),
        )
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit means for the documents' tokens."""
    docs = _table(spark, tables_dir, "documents")
    return length_histogram(docs.select(token_count(F.col("text"), vocabulary_path()).alias("n_tokens")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed order of all documents, with each source weighted by the square root of its number of documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, smoothed_weights(docs)).drop("text").orderBy("slot", "place")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, and checksums of its ids and of the text that they stand for."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = with_decoded(with_word_ids(docs, word_vocabulary_path()).drop("text"), word_vocabulary_path())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 100, by values in whole steps of 1/256.

    The labels of a seventh of the embeddings are changed first, so that some neighbours disagree.
    """
    vectors = _table(spark, tables_dir, "embeddings").where(finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)


def whiten_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of every embedding, whose values are first turned into whole steps of 1/64."""
    vectors = _table(spark, tables_dir, "embeddings").where(finite(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    found = whiten(vectors.select("vec_id", steps.alias("steps")), "steps", components)
    sums, n = F.array(*[F.lit(s).cast("long") for s in found.sums]).cast("array<bigint>"), F.lit(found.n).cast("long")
    gaps = F.zip_with("steps", sums, lambda x, s: (n * x - s) * (n * x - s))
    rows = found.rows.select("vec_id", F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g).alias("deviation"), F.posexplode("whitened"))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(found.identity_error).cast("double").alias("identity_error"),
    )
