"""Byte pair encoding of words, and back, for vocabularies with a mark on every word's last token.

Merging pairs step by step is slow, so the ids of a word are guessed first: from its
start, always the longest token that fits.  A guess is right exactly if merging the two
tokens of every adjacent pair gives back these two tokens, which is checked for all pairs
of many words at once.  Only words that fail are merged step by step.

The last letter of a word counts as a letter of its own, other than the same letter
inside a word, so that the mark needs no further care.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Added to the code of a word's last letter; letters stand for bytes and have codes below 512.
LAST = 1 << 10
NEVER = 1 << 40
#: Letters from which a word is merged with a queue.
LONG_WORD = 100
#: Length of all chunks of text whose ids a worker remembers.
REMEMBERED_CHARS = 8_000_000
#: Texts whose results are handed over together.
TEXTS_AT_ONCE = 256


def word_vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordBpe:
    """Ids of texts by a vocabulary file of the tokenizers library, and texts of ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, self.mark = settings["model"], settings["model"]["end_of_word_suffix"]
        library = Tokenizer.from_file(path)
        self._normalized, self._cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        self.ids = {self._letters(token): i for token, i in model["vocab"].items()}
        self.tokens = {i: token for token, i in (model["vocab"] | self.special).items()}
        #: Length of the longest token that begins with these letters.
        self._longest: dict[str, int] = {}
        for token in self.ids:
            self._longest[token[:3]] = max(len(token), self._longest.get(token[:3], 0))
        self._known: dict[str, bytes] = {}
        self._held = 0

        size = max(self.ids.values()) + 1
        left, right, made = np.array(
            [[self.ids[self._letters(t)] for t in (a, b, a + b)] for a, b in model["merges"]], np.int64
        ).reshape(-1, 3).T
        rank = np.arange(len(made))
        #: What each token was merged from and when; single letters were there before all merges.
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made[made], self.left[made], self.right[made] = rank, left, right
        keys = left * size + right
        order = np.argsort(keys)
        self._size, self._pairs, self._ranks = size, np.append(keys[order], NEVER), np.append(rank[order], NEVER)
        self.merges = dict(zip(zip(left.tolist(), right.tolist()), zip(rank.tolist(), made.tolist())))

    def _letters(self, token: str) -> str:
        """A token with its mark turned into the code of its last letter."""
        if not token.endswith(self.mark) or token == self.mark:
            return token
        return self._word(token[: -len(self.mark)])

    @staticmethod
    def _word(letters: str) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + LAST)

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When tokens ``a`` and ``b`` merge, if ever."""
        keys = a * self._size + b
        at = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[at] == keys, self._ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of adjacent tokens, whether merging leaves the border between them.

        The merges that made both tokens are undone from the last to the first.  The
        border falls if the tokens then beside it would have merged with each other
        before the merge just undone.  Equal merges go from left to right.
        """
        good = np.ones(len(a), bool)
        rows, a, b = np.arange(len(a)), a.copy(), b.copy()
        before = np.full(len(a), NEVER)  # a merge over the border has to be earlier than this
        while len(rows):
            falls = self._merge_rank(a, b) < before
            good[rows[falls]] = False
            first, second = self.made[a], self.made[b]
            go = ~falls & ((first >= 0) | (second >= 0))
            rows, a, b, first, second = rows[go], a[go], b[go], first[go], second[go]
            undo_first = first > second
            before = np.where(undo_first, first, second + 1)
            a, b = np.where(undo_first, self.right[a], a), np.where(undo_first, b, self.left[b])
        return good

    def guess(self, word: str) -> list[int]:
        """Always the longest token that fits, from the start of the word."""
        out, at = [], 0
        while at < len(word):
            end = min(len(word), at + self._longest.get(word[at : at + 3], 2))
            while word[at:end] not in self.ids:
                end -= 1
            out.append(self.ids[word[at:end]])
            at = end
        return out

    def merged(self, word: str) -> list[int]:
        """The word's ids by merging pairs in their order, from single letters."""
        if len(word) > LONG_WORD:
            return self._merged_long(word)
        tokens = [self.ids[letter] for letter in word]
        ranks = [self._when(pair) for pair in zip(tokens, tokens[1:])]
        while ranks and (first := min(ranks)) < NEVER:
            i = ranks.index(first)
            tokens[i : i + 2] = [self.merges[tokens[i], tokens[i + 1]][1]]
            del ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    ranks[k] = self._when((tokens[k], tokens[k + 1]))
        return tokens

    def _when(self, pair: tuple[int, int]) -> int:
        return self.merges[pair][0] if pair in self.merges else NEVER

    def _merged_long(self, word: str) -> list[int]:
        """As :meth:`merged`, with a queue of pairs in place of a look through all of them."""
        tokens = [self.ids[letter] for letter in word]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def consider(i: int, j: int) -> None:
            if i >= 0 and j < len(tokens) and (found := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(waiting, (found[0], i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            consider(i, i + 1)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue  # one of the two has merged with another since
            tokens[i], tokens[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            consider(before[i], i)
            consider(i, after[i])
        return [t for t in tokens if t >= 0]

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of many words (letters that stand for bytes, the last one marked)."""
        guesses = [self.guess(word) for word in words]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        fails = inside[~self.compatible(tokens[inside], tokens[inside + 1])]
        for i in np.unique(owner[fails]).tolist():
            guesses[i] = self.merged(words[i])
        return guesses

    def _split(self, text: str) -> list[str]:
        """The words of a chunk, in letters that stand for bytes.

        Unicode differs from one library to the next, so only plain text is cut here.
        """
        if text.isascii() and text.isprintable():
            return self._words.findall(text.lower())
        return [letters for letters, _ in self._cut(self._normalized(text)) if letters]

    def _pieces(self, chunk: str) -> list[str | int]:
        """The marked words of a chunk, and the ids of special tokens that stand in it."""
        if not self._special.search(chunk):
            return [self._word(w) for w in self._split(chunk)]
        parts = self._special.split(chunk)
        return [w for p in parts for w in ([self.special[p]] if p in self.special else map(self._word, self._split(p)))]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of every text, four bytes to an id, little-endian.

        Words never go over a blank, so each different chunk between blanks is looked at once.
        """
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({c for text in chunks for c in text if c not in self._known})
        pieces = [list(self._pieces(c)) for c in new]
        words = list({w for chunk in pieces for w in chunk if isinstance(w, str)})
        ids = dict(zip(words, self.word_ids(words)))
        found = {
            c: array("I", chain.from_iterable([w] if isinstance(w, int) else ids[w] for w in chunk)).tobytes()
            for c, chunk in zip(new, pieces)
        }
        self._known |= found
        out = [b"".join([self._known[c] for c in text]) for text in chunks]
        self._held += sum(map(len, new))
        if self._held > REMEMBERED_CHARS:
            self._known, self._held = {}, 0
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of a text's ids, marks included, with a blank between them."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def _with_column(table: DataFrame, source: str, target: StructField, convert: Callable[[list], list]) -> DataFrame:
    """``table`` with ``target``, made from the values of ``source`` a few rows at a time; a column of that name is replaced."""
    rest = table.drop(target.name)
    schema = StructType([*rest.schema.fields, target])
    kind = pa.binary() if isinstance(target.dataType, BinaryType) else pa.string()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                yield part.append_column(target.name, pa.array(convert(part.column(source).to_pylist()), kind))

    return rest.mapInArrow(add, schema)


def with_word_ids(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the ids of every whole text, four bytes to an id, little-endian.

    A null text counts as empty and has no ids.  Special tokens that stand in a text get
    their own ids; none are added.
    """
    return _with_column(docs, text, StructField("ids", BinaryType()), lambda texts: word_bpe(path).encode(t or "" for t in texts))


def with_decoded(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``decoded``: the text that the column ``ids`` stands for; null ids count as none."""
    return _with_column(docs, "ids", StructField("decoded", StringType()), lambda ids: [word_bpe(path).decode(i or b"") for i in ids])
