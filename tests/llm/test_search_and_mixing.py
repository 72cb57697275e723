import random

import pytest
from pyspark.sql import functions as F

from lexdex.llm import hamming_search
from lexdex.llm.fingerprints import combined, fingerprint_text, fingerprints, likeness
from lexdex.llm.hamming_search import nearest_codes, sign_code
from lexdex.llm.mixing import mix_sources, slots_in_period, smoothed_weights, whole_shares


@pytest.mark.parametrize("block", [500_000, 40])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hamming_search, "BLOCK_CODES", block)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", block // 4)
    monkeypatch.setattr(hamming_search, "BLOCKS", 3)
    rng = random.Random(1)
    codes = [(i, rng.getrandbits(32) & rng.getrandbits(32)) for i in range(400)] + [(i, 77) for i in range(400, 430)]
    rows = [(i, c.to_bytes(4, "big")) for i, c in codes] + [(None, b"0000"), (999, None)]
    table = spark.createDataFrame(rows, "id bigint, code binary")
    got = {(r["query_id"], r["rank"]): (r["distance"], r["id"]) for r in nearest_codes(table, table.where("id % 20 = 0"), 5).collect()}
    want = {}
    for q, c in codes:
        if q % 20 == 0:
            best = sorted(((c ^ d).bit_count(), i) for i, d in codes if i != q)[:5]
            want |= {(q, k): b for k, b in enumerate(best, 1)}
    assert got == want
    assert nearest_codes(table.limit(0), table, 5).count() == 0


def test_repeated_rows_leave_room_for_neighbours(spark):
    rows = [(1, 0)] * 9 + [(1, c) for c in (1, 2, 4, 8, 16, 32)] + [(2, 3)] * 2 + [(3, 7), (4, 15), (5, 31), (6, 0xFFFF)]
    table = spark.createDataFrame([(i, c.to_bytes(2, "big")) for i, c in rows], "id bigint, code binary")
    got = nearest_codes(table, table.where("id = 1 AND code = X'0000'"), 4).orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["distance"]) for r in got] == [(1, 2, 2), (2, 2, 2), (3, 3, 3), (4, 4, 4)]
    got = nearest_codes(table, table.where("id = 6"), 4).orderBy("rank").collect()
    assert [(r["id"], r["distance"]) for r in got] == [(5, 11), (4, 12), (3, 13), (2, 14)]


def test_codes_of_odd_vectors(spark):
    vectors = [([0.5, -1.0] * 8,), (None,), ([1.0],), ([None] + [1.0] * 15,)]
    codes = [r[0] for r in spark.createDataFrame(vectors, "v array<float>").select(sign_code(F.col("v"), 16)).collect()]
    assert codes == [b"\xaa\xaa", None, None, b"\x7f\xff"]


def test_sources_stay_within_one_block_of_their_share():
    rng = random.Random(2)
    for _ in range(50):
        shares = whole_shares({k: rng.random() + 0.001 for k in range(rng.randrange(1, 20))}, 100)
        period = sum(shares.values())
        for source, slots in slots_in_period(shares).items():
            assert len(slots) == shares[source]
            assert all(abs(sum(s < t for s in slots) - t * shares[source] / period) < 1 for t in range(period + 1))


def test_mixing_keeps_every_row(spark, odd_docs):
    mixed = mix_sources(odd_docs, smoothed_weights(odd_docs), block_chars=1000)
    assert sorted(mixed.columns) == sorted(["doc_id", "text", "source", "score", "block", "release", "deadline", "slot", "place"])
    assert mixed.count() == odd_docs.count()
    rows = [(i, f"s{i % 3}" if i % 5 else None, "x" * 100) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = mix_sources(docs, {"s0": 2.0, "s1": 1.0, None: 1.0}, block_chars=500).collect()
    assert {r["doc_id"] for r in mixed} == set(range(600))
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in mixed)
    assert len({(r["slot"], r["source"]) for r in mixed}) == len({r["slot"] for r in mixed})
    assert min(r["slot"] for r in mixed if r["source"] == "s2") > max(r["slot"] for r in mixed if r["source"] != "s2")
    assert mix_sources(docs.limit(0), {}).count() == 0


def test_fingerprints_are_sums_of_paragraphs(spark, odd_docs):
    texts = {"whole": "a b c\nd e\nf", "moved": "f\na b c\nd e", "part": "a b c\nf", "rest": "d e", "other": "x y z"}
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = fingerprints(table, ["name"])
    text = {r[0]: r[1] for r in found.select("name", fingerprint_text(F.col("vector"))).collect()}
    assert text["whole"] == text["moved"] and len(set(text.values())) == 4
    one, other = found.where("name = 'part'"), found.where("name = 'rest'").select(F.col("vector").alias("v"))
    both = one.join(other, F.lit(True)).select(fingerprint_text(combined(F.col("vector"), F.col("v")))).first()[0]
    assert both == text["whole"]
    near = found.alias("a").join(found.alias("b"), F.expr("a.name = 'whole' AND b.name != 'whole'"))
    near = {r[0]: r[1] for r in near.select("b.name", likeness(F.col("a.vector"), F.col("a.n_pairs"), F.col("b.vector"), F.col("b.n_pairs"))).collect()}
    assert near["moved"] == 1 and near["part"] > near["other"]
    assert fingerprints(odd_docs, ["doc_id"]).count() == 8
