"""Lines, tokens, word counts and the stop-list size on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from lexdex.functions.text import tokens_of
from lexdex.operators.text import corpus_token_positions, number_lines, tokenize
from lexdex.operators.vocabulary import Vocabulary, stop_count, word_count


def tokens(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(tokens_of("t").alias("w")).first()["w"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't re-use", ["don", "t", "re", "use"]),
        ("A_B, x=1 3.14", ["a_b", "x=1", "3", "14"]),
        ("a@b.com {k} «É»", ["a@b", "com", "{k}", "«é»"]),
        ('#1 [z]<q>&"w"\t(p)*/;:?!', ["1", "z", "q", "w", "p"]),
        ("a\fb", ["a\fb"]),
        ("back\\slash|bar $5 %x", ["back\\slash|bar", "$5", "%x"]),
        ("...", []),
        ("ΟΔΟΣ", ["οδος"]),
        ("İ", ["i̇"]),
        ("a\r\nb\rc", ["a", "b", "c"]),
    ],
)
def test_tokens(spark, text, expected):
    assert tokens(spark, text) == expected


@pytest.mark.parametrize(
    "text, lines",
    [
        ("a\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]),
        ("a\n\n", ["a", ""]),
        ("\n", [""]),
        ("", []),
        (None, []),
        ("x\ty\f z", ["x\ty\f z"]),
        ("last line without end", ["last line without end"]),
    ],
)
def test_lines(spark, text, lines):
    df = spark.createDataFrame([("d", text)], "doc string, text string")
    got = number_lines(df, keep=("doc",)).orderBy("line_no").collect()
    assert [r.line for r in got] == lines
    assert [r.line_no for r in got] == list(range(len(lines)))


def test_small_corpus_counts(spark, small_corpus):
    counts = word_count(tokenize(small_corpus, keep=()))
    got = {r.word: r.freq for r in counts.collect()}
    assert got == {"the": 5, "destiny": 4, "cat": 2, "dog": 2, "flap": 1, "s": 1}
    lines = number_lines(small_corpus, keep=("doc",))
    assert lines.count() == 6


def test_positions_count_tokens_on_each_line(spark, small_corpus):
    rows = corpus_token_positions(small_corpus).collect()
    assert len(rows) == 15
    b = sorted((r.line_no, r.pos, r.word) for r in rows if r.doc == "B, Part 1.txt")
    assert b == [(0, 1, "destiny"), (0, 2, "the"), (0, 3, "cat"), (0, 4, "flap"),
                 (2, 1, "the"), (2, 2, "destiny"), (2, 3, "destiny")]


def test_whole_text_and_line_tokenizers_agree(spark, small_corpus):
    by_text = sorted(r.word for r in tokenize(small_corpus, keep=()).collect())
    by_line = sorted(r.word for r in corpus_token_positions(small_corpus).collect())
    assert by_text == by_line


def test_case_does_not_matter(spark, small_corpus):
    upper = small_corpus.withColumn("text", F.upper("text"))
    a = sorted(r.word for r in tokenize(small_corpus, keep=()).collect())
    b = sorted(r.word for r in tokenize(upper, keep=()).collect())
    assert a == b


@pytest.mark.parametrize("v, expected", [(99, []), (100, ["w003"]), (199, ["w003"]), (200, ["w003", "w007"])])
def test_stop_list_size_at_default_rate(spark, v, expected):
    text = " ".join(f"w{i:03d}" for i in range(v)) + " w007 w003"
    df = spark.createDataFrame([("d", text)], "doc string, text string")
    vocab = Vocabulary.of(word_count(tokenize(df, keep=())))
    assert vocab.vocab_size == v
    assert [r.word for r in vocab.stop_words(1).orderBy("rank").collect()] == expected


def test_stop_count_is_integer_arithmetic():
    assert stop_count(199, 1) == 1
    assert stop_count(99, 1) == 0
    assert stop_count(7, 100) == 7
    with pytest.raises(ValueError):
        stop_count(10, 101)


def test_line_count_equals_numbered_lines(spark):
    from lexdex.functions.text import line_count
    from lexdex.operators.text import number_lines

    texts = ["", None, "a", "a\n", "a\n\n", "\r\n", "a\r\r\n", "a\rb\nc\r\n", "\n\n\n", "x\r", "last line open"]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc string, text string")
    counted = {r.doc: r.n for r in docs.select("doc", line_count("text").alias("n")).collect()}
    numbered = {}
    for r in number_lines(docs, keep=("doc",)).collect():
        numbered[r.doc] = numbered.get(r.doc, 0) + 1
    assert counted == {f"d{i}": numbered.get(f"d{i}", 0) for i in range(len(texts))}
