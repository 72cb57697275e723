import random

from lexdex.llm import near_duplicates
from lexdex.llm.components import connected_components
from lexdex.llm.near_duplicates import near_duplicate_classes, without_near_duplicates


def brute_force(texts, size, percent):
    """Smallest id reachable over links between all pairs of full shingle sets."""
    sets = {}
    for i, text in texts:
        words = text.lower().split()
        size_here = min(size, len(words))
        sets[i] = {tuple(words[k : k + size_here]) for k in range(len(words) - size_here + 1)} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def copies(seed=5):
    """Made-up texts: groups of copies in which more and more words are changed."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    out = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(1, 14)):
            out.append((len(out), " ".join(word() if rng.random() < 0.04 else w for w in base)))
    rng.shuffle(out)
    return out


def found(spark, texts, **options):
    rows = near_duplicate_classes(spark.createDataFrame(texts, "doc_id bigint, text string"), **options).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_equals_brute_force(spark):
    texts = copies()
    assert found(spark, texts, shingle_words=3, threshold=0.85) == brute_force(texts, 3, 85)


def test_crowded_bands_and_groups_in_blocks(spark, monkeypatch):
    texts = copies(7)
    monkeypatch.setattr(near_duplicates, "MAX_BAND_TEXTS", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    assert found(spark, texts) == brute_force(texts, 5, 80)


def test_odd_rows(odd_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # one of the three rows with the seven words stays, and all three texts without words
    assert sorted((r["doc_id"], len(r["text"] or "")) for r in kept.collect()) == [
        (1, 33), (2, 0), (3, 0), (4, 4), (5, len("ß Ünï 日本語 emoji 😀 words")), (6, 400_000), (7, 150_000)
    ]
    assert near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (5, 5), (None, 7)], "x bigint, y bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}
