"""Token ids equal those of the tokenizers library, id by id."""

import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from lexdex.llm.jobs import encode_documents
from lexdex.llm.tokens import encoded, vocabulary_path
from lexdex.llm.word_bpe import WordBpe, with_decoded, with_word_ids, word_bpe, word_vocabulary_path

#: Made up for the tests: special tokens, odd white space, scripts and cases, long words and runs.
ODD = [
    "",
    "a <|endoftext|> b",
    "<|endoftext|><|startoftext|>x<|END|> <|endoftext|>",
    "Hello,  WORLD's 'LL 123 don't\r\n\tl'été",
    "a\x1cb\x85c d e\x00f",
    "ΑΣ Σ İI ǅ ß ﬁ é ́ 日本語 한국어 😀👍🏽",
    "ᲉꟋ ՘ new and unassigned letters",
    "x" * 300_000,
    "ha" * 40_000 + "!",
    " " * 60_000 + "end",
    "</w> w> </ w </w>.",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary_path())


def _texts():
    """Words put together from tokens, few letters, punctuation and any letters at all."""
    rng = random.Random(5)
    tokens = [t.removesuffix("</w>") for t in word_bpe(word_vocabulary_path()).ids if t.isascii()]
    alphabets = ["ab", "etaoinsh", "!?.-</w>*", [chr(c) for c in [*range(1, 0x600), *range(0x4E00, 0x4F00)]]]
    for _ in range(400):
        yield " ".join("".join(rng.choices(tokens, k=3)) for _ in range(20))
        for letters in alphabets:
            yield " ".join("".join(rng.choices(letters, k=rng.randrange(1, 25))) for _ in range(20))


def test_word_ids_and_texts_equal_the_library(library):
    texts = [*ODD, *_texts()]
    own = WordBpe(word_vocabulary_path())
    found = own.encode(texts)
    for text, ids, want in zip(texts, found, library.encode_batch(texts, add_special_tokens=False)):
        assert ids == array("I", want.ids).tobytes(), text[:80]
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_a_guess_passes_exactly_when_merging_agrees():
    own = word_bpe(word_vocabulary_path())
    rng = random.Random(6)
    words = ["".join(rng.choices("ethanosri", k=rng.randrange(2, 12))) for _ in range(3000)]
    words = [own._word(w) for w in words]
    guesses = [own.guess(w) for w in words]
    right = [g == own.merged(w) for g, w in zip(guesses, words)]
    assert own.word_ids(words) == [own.merged(w) for w in words] == [own._merged_long(w) for w in words]
    assert 100 < sum(right) < 2900


def test_ids_with_the_end_mark_equal_the_library():
    path = vocabulary_path()
    library = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    for text in ODD:
        assert encoded(text, path) == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_odd_rows_keep_their_columns(spark, odd_docs):
    encoded_docs = with_decoded(with_word_ids(odd_docs.withColumnRenamed("slot", "ids"), word_vocabulary_path()), word_vocabulary_path())
    rows = encoded_docs.collect()
    assert len(rows) == odd_docs.count() and encoded_docs.columns == ["doc_id", "text", "source", "score", "ids", "decoded"]
    assert [bytes(r["ids"]) for r in rows if not r["text"]] == [b"", b""]
    assert with_word_ids(odd_docs.limit(0), word_vocabulary_path()).count() == 0


def test_job_gives_checksums_of_ids_and_text(spark, odd_docs, library, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, encode_documents(spark, str(tmp_path)).collect()), key=str)
    want = []
    for row in odd_docs.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        sums = [hashlib.sha256(b).hexdigest() for b in (array("I", ids).tobytes(), decoded.encode())]
        want.append((row["doc_id"], len(ids), *sums))
    assert got == sorted(want, key=str)
