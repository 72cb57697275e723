import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def no_labels(spark, tmp_path):
    """A folder of tables in which no document is labelled."""
    spark.createDataFrame([], "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(("name", "kept"), [("toxicity", 9), ("quality", 9), ("near duplicates", 7), ("mixing", 9)])
def test_stages_keep_odd_rows_and_columns(spark, odd_docs, no_labels, name, kept):
    found = STAGES[name](spark, odd_docs, no_labels)
    assert found.columns == odd_docs.columns
    assert found.count() == kept
    assert STAGES[name](spark, odd_docs.limit(0), no_labels).count() == 0


def test_packing_places_odd_rows(spark, odd_docs, no_labels):
    pieces = STAGES["packing"](spark, odd_docs, no_labels)
    assert pieces.where("piece = 0").count() == odd_docs.count()
    assert STAGES["packing"](spark, odd_docs.limit(0), no_labels).count() == 0


def test_sequences_hold_the_mixed_weights(spark, no_labels):
    """Made-up texts, a tenth from a rare source: while it lasts, a quarter of every stretch of sequences comes from it."""
    rng = random.Random(5)
    docs = [(i, "rare" if i % 10 == 0 else "hot", "word " * rng.randrange(200, 3000)) for i in range(6000)]
    table = spark.createDataFrame(docs, "doc_id bigint, source string, text string")
    STAGES["mixing"](spark, table, no_labels).write.parquet(f"{no_labels}/mixed")
    pieces = STAGES["packing"](spark, spark.read.parquet(f"{no_labels}/mixed"), no_labels).collect()
    stretches = max(r["sequence_id"] for r in pieces) // 200 + 1
    total, rare = [0] * stretches, [0] * stretches
    for r in pieces:
        total[r["sequence_id"] // 200] += r["length"]
        rare[r["sequence_id"] // 200] += r["length"] * (r["doc_id"] % 10 == 0)
    shares = [a / b for a, b in zip(rare, total)]
    lasting = int(0.35 * stretches)
    assert all(0.2 < share < 0.3 for share in shares[:lasting]), shares
    assert all(share < 0.05 for share in shares[stretches // 2 :]), shares


def test_decisions_of_all_stages_take_effect(spark, tmp_path):
    """Made-up texts of random syllables: a quarter each is toxic, poor, good, and a copy of a good one."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(800):
        words = ["".join(rng.choice(["ta", "no", "ri", "el", "su"]) for _ in range(rng.randrange(1, 4))) for _ in range(60)]
        kind = i % 4
        if kind == 0:
            words[20:20] = ["you", "zwarg"]
        elif kind == 1:
            words = [w + "%$#" for w in words]
        text = docs[-1][1] + " end" if kind == 3 else " ".join(words)
        docs.append((i, text, f"s{i % 3}"))
        labels.append((i, int(kind == 0), int(kind != 1)))
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    by_kind = [sum(i % 4 == kind for i in left) for kind in range(4)]
    assert by_kind[0] <= 6 and by_kind[1] <= 6 and by_kind[2] >= 194 and by_kind[3] <= 6
