import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from lexdex.session import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)


# A small corpus with two documents, an empty one and an unreadable one.
SMALL_CORPUS = [
    ("A Night's Dream.txt", "The cat, the DOG.\n\nThe dog's destiny!\n"),
    ("B, Part 1.txt", "Destiny: the cat-flap\r\n...\r\nthe destiny destiny"),
    ("empty.txt", ""),
    ("null.txt", None),
]


@pytest.fixture
def small_corpus(spark):
    return spark.createDataFrame(SMALL_CORPUS, "doc string, text string")
