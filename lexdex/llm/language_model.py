"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the word pairs of the training texts: tasks count their own texts
first and deal the counts by the pair's first word, so a pair's total and the
numbers of different followers come together in one place.  The totals stay in
the shared checkpoint folder as sorted arrays of hashes, one file a shard;
workers map them into memory and look up whole batches of texts.  Nothing but
file names and a few sums reaches the driver.

A text is its words followed by one end, which also precedes its first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, scratch_dir
from .row_groups import groups_of
from .shared_files import mapped_arrays, write_arrays
from .words import mixed, word_hashes

END = np.uint64(0x5DEECE66D1234567)
#: Words a task looks up at once, and words it counts before it deals the counts out (about 100 bytes each).
BLOCK_WORDS, COUNTED_WORDS = 700_000, 2_000_000
#: Word pairs that share one file; more data makes more files, not larger ones.
SHARD_WORDS = 3_000_000
#: Words that are one in so many tokens or more are frequent; their pairs are spread over all files.
FREQUENT = 200

_PAIR_FILE = ("<u8", "<u4")
_WORD_FILE = ("<u8", "<i8", "<u4", "<u4", "<u4", "<u4")


def _sequences(texts: pa.Array, block: int = BLOCK_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts, each text with an end before and after it, and where each text begins; in blocks of bounded size."""
    held, starts, size = [], [], 0
    for words, bounds in word_hashes(texts):
        n = len(bounds) - 1
        tokens = np.insert(words, bounds[:-1], END)
        held.append(tokens)
        starts.append(bounds[:-1] + np.arange(n) + size)
        size += len(tokens)
        if size >= block:
            yield np.append(np.concatenate(held), END), np.append(np.concatenate(starts), size)
            held, starts, size = [], [], 0
    if held:
        yield np.append(np.concatenate(held), END), np.append(np.concatenate(starts), size)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0xD6E8FEB86659FD93) + second)


def _totals(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sorted distinct keys, the sums of each column by key, and a row number for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = [np.add.reduceat(c[order], starts) if len(starts) else c[:0] for c in columns]
    return keys[starts], sums, order[starts]


def _packed(shards: np.ndarray, columns: list[np.ndarray], names: list[str], **more) -> Iterator[pa.RecordBatch]:
    """A row for each shard, with its part of every column as bytes."""
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    columns = [c[order] for c in columns]
    for shard in np.unique(shards):
        i, j = np.searchsorted(shards, [shard, shard + 1])
        values = {"shard": pa.array([shard], pa.int64())}
        values |= {n: pa.array([c[i:j].tobytes()], pa.binary()) for n, c in zip(names, columns)}
        yield pa.record_batch(values | more)


def _joined(group: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in group.column(name).to_pylist() if x), kind)


def _classes(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)]


def discounts(classes: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and 3 or more, given how many items have counts 1 to 4."""
    n1, n2, n3, n4 = classes
    if not (n1 and n2):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    values = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
    return tuple(min(max(v, 0.1), k - 0.1) for k, v in enumerate(values, 1))


def _taken(counts: np.ndarray, discount: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discount])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class LanguageModel:
    """A counted model; ``score`` is its use.  The arrays stay in ``folder``."""

    folder: str
    pair_files: dict[int, str]
    word_files: dict[int, str]
    pair_shards: int
    word_shards: int
    spread: np.ndarray
    pair_discount: tuple[float, float, float]
    word_discount: tuple[float, float, float]
    train_tokens: int
    vocabulary: int
    followed: int
    word_rest: float

    def _find(self, files: dict[int, str], kinds: tuple[str, ...], shards: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Values stored for each key, 0 where there are none."""
        order = np.argsort(keys)
        order = order[np.argsort(shards[order], kind="stable")]
        shards, keys = shards[order], keys[order]
        out = [np.zeros(len(keys), np.int64) for _ in kinds[1:]]
        for shard in np.unique(shards):
            if int(shard) not in files:
                continue
            i, j = np.searchsorted(shards, [shard, shard + 1])
            stored, *values = mapped_arrays(self.folder, files[int(shard)], kinds)
            at = np.minimum(np.searchsorted(stored, keys[i:j]), len(stored) - 1)
            known = stored[at] == keys[i:j]
            for column, value in zip(out, values):
                column[order[i:j]] = np.where(known, value[at], 0)
        return out

    def _scores(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for tokens, starts in _sequences(texts):
            words, where = np.unique(tokens, return_inverse=True)
            count, ones, twos, more, before = self._find(self.word_files, _WORD_FILE, words % np.uint64(self.word_shards), words)
            plain = np.log10((count + 1) / (self.train_tokens + self.vocabulary + 1))
            alone = (before - _taken(before, self.word_discount)) / max(self.followed, 1) + self.word_rest / (self.vocabulary + 1)
            d1, d2, d3 = self.pair_discount
            rest = np.where(count > 0, (d1 * ones + d2 * twos + d3 * more) / np.maximum(count, 1), 1.0)
            first, second = where[:-1], where[1:]
            a, b = tokens[:-1], tokens[1:]
            (pairs,) = self._find(self.pair_files, _PAIR_FILE, _pair_shard(a, b, self.spread, self.pair_shards), _pair_keys(a, b))
            chance = (pairs - _taken(pairs, self.pair_discount)) / np.maximum(count[first], 1) + rest[first] * alone[second]
            begins = starts[:-1]
            yield (
                np.diff(starts),
                np.add.reduceat((count[second] > 0).astype(np.int64), begins),
                np.add.reduceat(plain[second], begins),
                np.add.reduceat(np.log10(chance), begins),
            )

    def score(self, text: Column) -> Column:
        """Per text: ``n_tokens``, ``n_known`` (seen in training), ``base_score`` (add-one word counts) and ``score``, both log10 probabilities of the whole text."""
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

        @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
        def scores(texts: pa.Array) -> pa.Array:
            parts = list(self._scores(texts))
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], kind) for k, kind in enumerate(kinds.values())], list(kinds)
            )

        return scores(text)

    def perplexity(self, text: Column) -> Column:
        """10 to the mean negative log10 probability of a token."""
        scores = self.score(text)
        return F.pow(F.lit(10.0), -scores["score"] / scores["n_tokens"])


def _pair_shard(first: np.ndarray, second: np.ndarray, spread: np.ndarray, shards: int) -> np.ndarray:
    return (first + np.where(np.isin(first, spread), second, np.uint64(0))) % np.uint64(shards)


def _frequent(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Frequent words, and the number of all tokens.

    A task only reports words that reach half the frequency in a block of its
    texts.  The blocks that leave a frequent word out hold less than half of it,
    so it still has half the frequency in the sum.  No more than 2 * FREQUENT
    words have that, and the driver gets these.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, starts in _sequences(batch.column(0)):
                words, counts = np.unique(tokens[:-1], return_counts=True)
                often = counts * 2 * FREQUENT >= len(tokens) - 1
                found = pa.array([None, *words[often].view(np.int64).tolist()], pa.int64())
                yield pa.record_batch([found, pa.array([len(tokens) - 1, *counts[often].tolist()], pa.int64())], ["word", "n"])

    sums = checkpointed(texts.mapInArrow(report, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total = sums.where("word IS NULL").first()
    total = total["n"] if total else 0
    words = [r["word"] for r in sums.where(F.col("word").isNotNull() & (F.col("n") * 2 * FREQUENT >= total)).collect()]
    return np.array(words, np.int64).view(np.uint64), total


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count a model over all texts of ``docs``.  A null text counts as an empty one; without rows every token is unknown.

    Only the named column is read.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "language-model")
    texts = docs.select(F.col(text).alias("text"))
    spread, size = _frequent(texts)
    shards = size // SHARD_WORDS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _sequences(batch.column(0), COUNTED_WORDS):
                a, b = tokens[:-1], tokens[1:]
                _, (n,), rows = _totals(_pair_keys(a, b), [np.ones(len(a), np.uint32)])
                rows, n = rows[order := np.argsort(a[rows])], n[order]
                yield from _packed(_pair_shard(a[rows], b[rows], spread, shards), [a[rows], b[rows], n.astype("<u4")], ["first", "second", "n"])

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "shard"):
            a, b = _joined(group, "first", "<u8"), _joined(group, "second", "<u8")
            keys, (n,), rows = _totals(_pair_keys(a, b), [_joined(group, "n", "<u4")])
            file = write_arrays(folder, [keys, n.astype("<u4")])
            yield pa.record_batch(
                {"shard": group.column("shard")[:1].combine_chunks(), "word": pa.nulls(1, pa.binary()), "counts": pa.nulls(1, pa.binary()), "before": pa.nulls(1, pa.binary()), "file": pa.array([file]), "classes": pa.array([_classes(n)], pa.list_(pa.int64()))}
            )
            more = {"file": pa.nulls(1, pa.string()), "classes": pa.nulls(1, pa.list_(pa.int64()))}
            words, sums, _ = _totals(a[rows], [n.astype(np.int64), (n == 1).astype(np.int64), (n == 2).astype(np.int64), (n > 2).astype(np.int64)])
            counts = np.stack(sums, axis=1)
            for part in _packed(words % np.uint64(shards), [words, counts], ["word", "counts"], before=pa.nulls(1, pa.binary()), **more):
                yield part.select(["shard", "word", "counts", "before", "file", "classes"])
            words, (before,), _ = _totals(b[rows], [np.ones(len(rows), np.int64)])
            for part in _packed(words % np.uint64(shards), [words, before], ["word", "before"], counts=pa.nulls(1, pa.binary()), **more):
                yield part.select(["shard", "word", "counts", "before", "file", "classes"])

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "shard"):
            files = group.filter(group.column("file").is_valid()).select(["shard", "file", "classes"])
            yield from files.append_column("facts", pa.nulls(files.num_rows, pa.list_(pa.int64()))).to_batches()
            led = group.filter(group.column("counts").is_valid())
            after = group.filter(group.column("before").is_valid())
            one, two = _joined(led, "word", "<u8"), _joined(after, "word", "<u8")
            counts = _joined(led, "counts", "<i8").reshape(-1, 4)
            columns = [np.append(c, np.zeros(len(two), np.int64)) for c in counts.T]
            columns.append(np.append(np.zeros(len(one), np.int64), _joined(after, "before", "<i8")))
            words, sums, _ = _totals(np.append(one, two), columns)
            n, before = sums[0], sums[4]
            facts = [int(n.sum()), int(np.count_nonzero(n)), int(before.sum()), int(np.count_nonzero(before > 2)), *_classes(before)]
            file = write_arrays(folder, [words, *[c.astype(kind) for c, kind in zip(sums, _WORD_FILE[1:])]])
            yield pa.record_batch(
                {"shard": group.column("shard")[:1].combine_chunks(), "file": pa.array([file]), "classes": pa.nulls(1, pa.list_(pa.int64())), "facts": pa.array([facts], pa.list_(pa.int64()))}
            )

    def by_shard(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(shards, F.col("shard").cast("int"))

    counted = texts.mapInArrow(count, "shard bigint, first binary, second binary, n binary")
    pairs = by_shard(counted).mapInArrow(store_pairs, "shard bigint, word binary, counts binary, before binary, file string, classes array<bigint>")
    files = checkpointed(by_shard(pairs).mapInArrow(store_words, "shard bigint, file string, classes array<bigint>, facts array<bigint>")).collect()
    stored, words = [r for r in files if r["classes"] is not None], [r for r in files if r["facts"] is not None]
    pair_classes = [sum(r["classes"][k] for r in stored) for k in range(4)]
    tokens, vocabulary, followed, often, *word_classes = [sum(r["facts"][k] for r in words) for k in range(8)]
    word_discount = discounts(word_classes)
    given = word_discount[0] * word_classes[0] + word_discount[1] * word_classes[1] + word_discount[2] * often
    return LanguageModel(
        folder, {r["shard"]: r["file"] for r in stored}, {r["shard"]: r["file"] for r in words}, shards, shards, spread,
        discounts(pair_classes), word_discount, tokens, vocabulary, followed, given / followed if followed else 1.0,
    )
