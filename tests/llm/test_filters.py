import random

import numpy as np
from pyspark.sql import functions as F

from lexdex.llm.jobs import filter_urls
from lexdex.llm.quality import DEPTH, FILTERS, WIDTH, ByteNetwork, train_quality
from lexdex.llm.toxicity import ToxicityModel, learn_insults, train_toxicity
from lexdex.llm.url_filter import judge_urls


def labelled(spark, bad):
    """Made-up texts of random syllables; ``bad`` turns every fourth one into a bad one."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(["ta", "no", "ri", "el", "su"]) for _ in range(rng.randrange(1, 4))) for _ in range(60)]
        rows.append((i, " ".join(bad(words, rng) if i % 4 == 0 else words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, bad int")
    return table.where("doc_id < 480"), table.where("doc_id >= 480")


def test_toxic_words_are_learned(spark, odd_docs):
    train, held = labelled(spark, lambda w, rng: [*w[:20], "you", "zwarg" + rng.choice(["", "el", "us"]), *w[20:], "zwarg"])
    model = train_toxicity(train, train, "bad")
    right = held.where((model.score(F.col("text")) >= 0.5).cast("int") == F.col("bad"))
    assert right.count() >= 0.97 * held.count()
    assert odd_docs.where(model.score(F.col("text")) < 0.5).count() == odd_docs.count()
    assert train_toxicity(train, train.limit(0), "bad").insults == {}


def test_the_clause_decides():
    model = ToxicityModel({"zwarg": 2.0})
    plain, addressed = model.clause_score("a zwarg"), model.clause_score("you are a zwarg")
    assert model.clause_score("not a zwarg") < plain < addressed
    assert model.clause_score("he said a zwarg") < plain
    assert model.clause_score("kill you") > model.clause_score("kill time") == 0
    assert [s for *_, s in model.clause_scores("he said so. a zwarg! not here")] == [plain]


def test_threats_and_elided_insults_in_four_languages():
    """Made-up sentences."""
    model = ToxicityModel({"idiot": 2.0})
    threats = ["i will kill you", "ich werde dich töten", "ich werde sie töten", "je vais te tuer", "je vais vous tuer", "te voy a matar"]
    threats += ["i will murder you", "i killed you", "ich bringe dich um", "ich bringe sie noch um", "je te tuerai", "te mataré"]
    for text in threats:
        assert [s > 0 for *_, s in model.clause_scores(text)] == [True], text
    for text in ["you can beat this level", "sie schlagen einen termin vor", "vous pouvez frapper", "don\u2019t kill time", "bring das um acht", "smoking kills you"]:
        assert model.clause_score(text) == 0, text
    for text in ["what an idiot", "so ein idiot", "tas d'idiots", "espèce d\u2019idiot", "l'idiot", "qué idiota"]:
        assert [s for *_, s in model.clause_scores(text)] == [2.0], text


def test_a_wide_vocabulary_of_insults_is_kept(spark):
    """Made-up words of random letters, all of them in every toxic text."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(10)) for _ in range(900)]
    rows = [(" ".join(words), 1)] * 40 + [("plain words", 0)] * 40
    model = ToxicityModel(learn_insults(spark.createDataFrame(rows, "text string, label int")))
    assert all(model.clause_score(word) > 0 for word in words)


def test_filters_see_every_byte():
    rng = np.random.default_rng(7)
    network = ByteNetwork(*(rng.standard_normal(s) for s in ((256, DEPTH), (WIDTH * DEPTH, FILTERS), FILTERS, FILTERS)), 0.0)
    text = rng.integers(97, 123, 300).astype(np.uint8)
    padded = [np.concatenate([np.full(n, 32, np.uint8), text]) for n in (20, 21)]
    assert np.allclose(network.chunk_values(padded[0])[0], network.chunk_values(padded[1])[0])


def test_poor_passages_are_learned(spark, odd_docs):
    train, held = labelled(spark, lambda w, rng: [*w[:20], *[x + "%$#" for x in w[20:]]])
    model = train_quality(train, train.withColumn("good", 1 - F.col("bad")), "good")
    right = held.where((model.score(F.col("text")) < 0.5).cast("int") == F.col("bad"))
    assert right.count() >= 0.97 * held.count()
    assert odd_docs.select(model.score(F.col("text")).alias("p")).where("p BETWEEN 0 AND 1").count() == odd_docs.count()


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
URLS = {
    "http://a.example.COM/en/1?x=/es/": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://example.net/es": ("example.net", "/es", None, "unknown"),
    "x://example.net/es/#a": ("example.net", "/es/", "net/es/", "block"),
    "http://com?q": ("com", "", None, "unknown"),
    "no scheme.com/en/": ("", "", None, "unknown"),
    "": ("", "", None, "unknown"),
    None: ("", "", None, "unknown"),
}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "old") for u in [*URLS, *URLS]], "url string, host string")
    rows = judge_urls(pages, rules, otherwise="unknown").collect()
    assert len(rows) == 2 * len(URLS)
    assert all(tuple(r)[1:] == URLS[r["url"]] for r in rows)
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(rows)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_of_many_lengths_equal_a_look_at_each(spark, tmp_path):
    rng = random.Random(13)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "example.net", ""]
    path = lambda: "/" + "".join(rng.choices("ab/", k=rng.randrange(60)))
    rules = {(rng.choice(hosts[:5]), path()): rng.choice(["allow", "block"]) for _ in range(300)} | {("example.com", "/a"): "block"}
    urls = {i: f"http://{rng.choice(hosts)}{path()}{rng.choice(['', '?a', '#a'])}" for i in range(300)}
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    found = {r["id"]: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "id int, url string"), table, otherwise="none").collect()}
    for i, row in found.items():
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (f".{row['host']}").endswith(f".{h}") and row["path"].startswith(p)]
        assert (row["rule"], row["verdict"]) == max(fits, default=(0, None, "none"))[1:], urls[i]
    assert len(found) == 300 and {r["verdict"] for r in found.values()} == {"allow", "block", "none"}


def test_url_job_judges_every_page(spark, tmp_path):
    pages = [(1, "http://WWW.Example.com/en/x"), (2, "http://example.com/en/"), (3, "x://a.net/fr/?q"), (4, "no host"), (5, None), (5, None), (None, "x://b.com")]
    spark.createDataFrame(pages, "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = filter_urls(spark, str(tmp_path))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (1, "www.example.com", "/en/x", "www.example.com/en/", "allow"),
            (2, "example.com", "/en/", "example.com/en/", "block"),
            (3, "a.net", "/fr/", "net/fr/", "block"),
            (4, "", "", None, "allow"),
            (5, "", "", None, "allow"),
            (5, "", "", None, "allow"),
            (None, "b.com", "", None, "allow"),
        ],
        key=str,
    )
