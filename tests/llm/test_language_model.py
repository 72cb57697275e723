import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexdex.llm.language_model import discounts, train_language_model

#: Made-up texts.
TRAIN = ["the cat sat on the mat", "The cat ran", "a dog sat on the mat", "", "the end"] * 3 + ["one more dog ran on the mat", "cat"]


def by_definition(train, text):
    """Log-probability of a text, written down from the definition of the smoothing."""
    pairs = Counter()
    for t in train:
        words = t.lower().split()
        pairs.update(zip(["/"] + words, words + ["/"]))
    count, before, after = Counter(), Counter(), defaultdict(lambda: [0, 0, 0])
    for (a, b), n in pairs.items():
        count[a] += n
        before[b] += 1
        after[a][min(n, 3) - 1] += 1
    classes = lambda c: discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])
    d, e = classes(pairs), classes(before)
    kinds = len(pairs)
    rest = sum(e[min(n, 3) - 1] for n in before.values()) / kinds

    def chance(a, b):
        alone = (before[b] - (e[min(before[b], 3) - 1] if before[b] else 0)) / kinds + rest / (len(count) + 1)
        if not count[a]:
            return alone
        n = pairs[a, b]
        return (n - (d[min(n, 3) - 1] if n else 0)) / count[a] + sum(x * y for x, y in zip(d, after[a])) / count[a] * alone

    assert sum(chance("the", w) for w in [*count, "unseen"]) == pytest.approx(1)
    words = text.lower().split()
    return sum(math.log10(chance(a, b)) for a, b in zip(["/"] + words, words + ["/"]))


def test_scores_follow_the_definition(spark):
    texts = ["the cat sat", "a strange dog ran on", "", "mat the the"]
    model = train_language_model(spark.createDataFrame([(t,) for t in TRAIN], "text string"))
    assert model.train_tokens == sum(len(t.split()) + 1 for t in TRAIN)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", model.score(F.col("text")).alias("s"))
    for text, s in rows.collect():
        assert s["score"] == pytest.approx(by_definition(TRAIN, text))
        assert s["n_tokens"] == len(text.split()) + 1


def test_odd_and_empty_input(odd_docs):
    model = train_language_model(odd_docs)
    assert odd_docs.select(model.score(F.col("text"))["score"].alias("s")).where("s < 0").count() == odd_docs.count()
    nothing = train_language_model(odd_docs.limit(0))
    assert nothing.train_tokens == 0
    assert odd_docs.select(nothing.score(F.col("text"))["n_known"].alias("n")).agg(F.max("n")).first()[0] == 0
