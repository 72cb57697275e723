"""The jobs over a folder of tables, against answers worked out row by row.  All texts are made up."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexdex.llm import components, jobs


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of random words: every fifth is a copy with few changes; those with ``zwarg`` are toxic and of poor quality."""
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("tables"))
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 6))) for _ in range(200)]
    texts = {}
    for i in range(400):
        text = texts[i - 1].split() if i % 5 == 4 else rng.choices(words, k=60)
        if i % 5 == 4:
            text[rng.randrange(len(text))] = "changed"
        if i % 3 == 0:
            text[10:10] = ["zwarg", "%$#@", "Zwarg"]
        texts[i] = " ".join(text)
    texts |= {400: "", 401: "one", 402: "ONE"}
    rows = [(i, t, f"s{i % 3}") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("zwarg" in texts[i]), int("zwarg" not in texts[i])) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.mark.parametrize("job, divisor, held, limit, marked", [(jobs.score_toxicity, 5, 0, 0.5, 1), (jobs.score_quality, 4, 2, 0.7, 0)])
def test_held_out_documents_are_judged(spark, tables, job, divisor, held, limit, marked):
    folder, texts = tables
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (remainder(r["doc_id"], divisor) == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    right = sum(r["predicted"] == (marked if "zwarg" in texts[r["doc_id"]] else 1 - marked) for r in tested)
    assert right >= 0.95 * len(tested)


def test_language_scores_know_the_training_part(spark, tables):
    folder, texts = tables
    counts = Counter(w for i, t in texts.items() if remainder(i, 7) != 2 for w in [*t.lower().split(), "\n"])
    total = sum(counts.values())
    for r in jobs.score_language(spark, folder).collect():
        tokens = [*texts[r["doc_id"]].lower().split(), "\n"]
        assert r["held_out"] == (remainder(r["doc_id"], 7) == 2)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert r["score"] < 0


def test_near_duplicates_equal_a_look_at_all_pairs(spark, tables):
    folder, texts = tables
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    least = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 85 * len(sets[i] | sets[j]):
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = {k: new if v == old else v for k, v in least.items()}
    got = {r["doc_id"]: r for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert len(set(least.values())) < len(least)


def test_fingerprints_of_repeated_and_missing_ids(spark, tmp_path):
    texts = [(1, "a b c d\ne f g h"), (1, "a b c d\ne f g h"), (2, "héllo wörld 😀 again"), (3, None), (None, "no id here"), (4, "the last one")]
    spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.fingerprint_documents(spark, str(tmp_path)).collect()
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0]))
    want = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        taken = len(text) // 4
        want.append((i, len(text), hashlib.sha256((text[: len(text) - taken] + following[:taken]).encode()).hexdigest()))
    assert sorted([(r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows], key=str) == sorted(want, key=str)
    assert len({r["fingerprint"] for r in rows if r["doc_id"] == 1}) == 1
    assert sorted(r["near_next"] for r in rows if r["doc_id"] == 1)[-1] == 1


def test_links_of_a_hub_are_split(spark):
    """Half of all links lead to one node; the limits are low enough for a small table to count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        links = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("a"), (F.col("id") + 1).alias("b"))
        joined = components._to_smallest(links)
        assert joined.where("a = 0 AND least = 1").count() == 100_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_texts_are_shuffled_once_to_meet_the_next_document(spark):
    docs = spark.range(50).select(F.struct("id").alias("row"), F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int")).alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edited = jobs._with_next(docs)
        assert len(edited.collect()) == 50
        plan = edited._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ReusedExchange [row" in plan
