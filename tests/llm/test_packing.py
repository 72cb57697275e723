import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexdex.llm.length_histogram import length_histogram, length_quantile, tokens_within
from lexdex.llm.packing import pack, plan_sequences, token_pieces
from lexdex.llm.tokens import vocabulary_path, with_token_ids


def test_pieces_hold_the_ids_of_whole_texts(odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = with_token_ids(odd_docs, vocabulary_path(), 0)
    rows = pack(token_pieces(ids, 64), 64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r["slot"]].append((r["start"], r["length"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for slot, text in odd_docs.select("slot", "text").collect():
        pieces = sorted(texts[slot])
        whole = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(length == 64 for _, length, _ in pieces[1:])
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + [n for _, n in sorted(places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 64


def test_exact_combinations_come_first():
    assert sum(n for _, n in plan_sequences({7: 2, 5: 2, 3: 2, 4: 1, 6: 1}, 10)) == 4
    assert plan_sequences({10: 3}, 10) == [((10,), 3)]
    assert plan_sequences({}, 10) == []


def test_wrong_lengths_are_an_error(spark):
    for length in (0, 11, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(length,)], "length bigint"), 10)
    assert pack(spark.createDataFrame([], "length bigint"), 10).count() == 0


def test_histogram_equals_direct_sums(spark):
    lengths = [3, 3, 5, 2000, 1024, 1023, 7, 9000]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens bigint"))
    for r in histogram.collect():
        assert r["n_at_least"] == sum(n >= r["length"] for n in lengths)
        assert r["tokens_at_least"] == sum(n for n in lengths if n >= r["length"])
        assert r["tokens_within"] == sum(min(n, r["length"]) for n in lengths) == tokens_within(histogram, r["length"])
    assert length_quantile(histogram, 0.5) == 7
    assert length_histogram(spark.createDataFrame([], "n_tokens bigint")).count() == 0
