"""Ranked pages, phrases, suggestions, context, corrections and index comparison on small corpora."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from lexdex.operators import  spelling
from lexdex.operators.comparison import differing_words
from lexdex.operators.context import search_beginnings, words_in_context
from lexdex.operators.sessions import reformulations
from lexdex.operators.text import number_lines, tokenize

REQUESTS = "request_id bigint, query string, mode string"


def _scores(docs, words, every):
    """Each document's score, straight from the formula."""
    tokens = {d: Counter(t.split()) for d, t in docs.items() if t}
    mean = sum(sum(c.values()) for c in tokens.values()) / len(tokens)
    out = {}
    for doc, counts in tokens.items():
        found = [w for w in words if counts[w]]
        if not found or (every and len(found) < len(words)):
            continue
        total = 0
        for w in found:
            holding = sum(w in c for c in tokens.values())
            rarity = math.log(1 + (len(tokens) - holding + 0.5) / (holding + 0.5))
            total += rarity * 2.2 * counts[w] / (counts[w] + 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean))
        out[doc] = round(total, 6)
    return out


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("short_word", [24, 5])
def test_suggestions_equal_all_pairs(spark, monkeypatch, short_word):
    monkeypatch.setattr(spelling, "SHORT_WORD", short_word)
    rng = random.Random(8)
    make = lambda n: "".join(rng.choices("abé😀", k=n))
    words = {make(rng.randrange(1, 12)): rng.randrange(1, 4) for _ in range(150)}
    texts = {make(rng.randrange(1, 13)) for _ in range(80)} | {"a", " b!", "x" * 400}
    table = spark.createDataFrame(list(words.items()), "word string, freq bigint")
    found = spelling.closest_words(spark.createDataFrame([(t,) for t in texts], "text string"), table)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()
    want = {}
    for text in texts:
        distance, freq, word = min((_edits(text, w), -f, w) for w, f in words.items())
        if distance <= 2:
            want[text] = (word, distance)
    assert {r["text"]: (r["word"], r["distance"]) for r in found.collect()} == want


def test_context_keeps_lines_as_they_are(spark, small_corpus):
    asked = spark.createDataFrame([("destiny",), ("destiny",), ("cat",), ("the",), ("unicorn",)], "word string")
    stop = spark.createDataFrame([(1, "the")], "rank bigint, word string")
    got = words_in_context(number_lines(small_corpus, keep=("doc",)), asked, stop, 1).collect()
    dream, part = "A Night's Dream.txt", "B, Part 1.txt"
    assert sorted(tuple(r) for r in got) == [
        ("cat", dream, 0, "The cat, the DOG.", [2], 1),
        ("cat", part, 0, "Destiny: the cat-flap", [3], 1),
        ("destiny", dream, 2, "The dog's destiny!", [4], 2),
        ("destiny", part, 0, "Destiny: the cat-flap", [1], 2),
        ("destiny", part, 2, "the destiny destiny", [2, 3], 2),
    ]


def test_beginnings_are_taken_literally(spark):
    postings = spark.createDataFrame([("lantern", 1), ("lantern", 2), ("lant%", 1), ("la", 3), ("élan", 4)], "word string, doc bigint")
    beginnings = spark.createDataFrame([("lant",), ("lant%",), ("l_",), ("é",), ("lanterns",)], "beginning string")
    got = search_beginnings(postings, postings.select("word").distinct(), beginnings, rows_per_task=1)
    got = {(r["beginning"], r["word"], r["doc"]) for r in got.collect()}
    assert got == {("lant", "lantern", 1), ("lant", "lantern", 2), ("lant", "lant%", 1), ("lant%", "lant%", 1), ("é", "élan", 4)}


def test_failed_searches_take_the_next_success(spark):
    at = lambda h, m: dt.datetime(2026, 3, 1, h, m)
    rows = [  # request_id, session, time, text, found; rows are in no order
        (4, 1, at(9, 50), "lamp", False),
        (1, 1, at(9, 10), "lantren", False),
        (3, 1, at(9, 20), "ghost", True),
        (2, 1, at(9, 20), "lantern", True),
        (5, 1, at(13, 0), "", False),
        (6, 1, at(14, 5), "light", True),
        (7, 1, at(15, 0), "late", False),
        (8, 2, at(9, 0), "lantren", False),
        (9, 2, at(9, 0), "lantern", True),
    ]
    answers = spark.createDataFrame(rows, "request_id bigint, session_id bigint, issued_at timestamp, text string, found boolean")
    got = {tuple(r) for r in reformulations(answers).collect()}
    assert got == {("lantren", "lantern", 2, 2), ("lamp", "light", 1, 1)}


def test_comparison_finds_lost_extra_and_repeated_postings(spark):
    same = [("same", "a", 0, n) for n in range(5)]
    stored = [*same, ("lost", "a", 0, 1), ("extra", "a", 0, 1), ("extra", "b", 0, 1), ("old", "a", 9, 9), ("twice", "a", 1, 1)]
    built = [*same[::-1], ("lost", "a", 0, 1), ("lost", "a", 0, 2), ("extra", "a", 0, 1), ("new", "a", 1, 1), ("twice", "a", 1, 1), ("twice", "a", 1, 1)]
    schema = "word string, doc string, line_no bigint, pos bigint"
    got = differing_words(spark.createDataFrame(stored, schema), spark.createDataFrame(built, schema))
    assert {tuple(r) for r in got.collect()} == {("lost", 1, 2, 1, 0), ("extra", 2, 1, 0, 1), ("old", 1, 0, 0, 1), ("new", 0, 1, 1, 0)}
