import pytest

from lexdex.llm.workers import import_from_here


@pytest.fixture(autouse=True)
def _workers(spark):
    import_from_here(spark)


#: Made up for the tests: ids and texts with nulls, repeats, odd white space and other scripts.
ODD_TEXTS = [
    (1, "one two three four five six seven"),
    (1, "one two three four five six seven"),
    (2, ""),
    (3, None),
    (None, "ONE two three\tfour five\nsix seven"),
    (4, " \n\t "),
    (5, "ß Ünï 日本語 emoji 😀 words"),
    (6, "x" * 400_000),
    (7, "long " * 30_000),
]


@pytest.fixture
def odd_docs(spark):
    """Odd texts in a table with columns whose names the operators use themselves."""
    rows = [(i, t, "s", i, k) for k, (i, t) in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score bigint, slot bigint")
