"""Toxicity of texts by a weighted finite-state grammar over clauses.

A first transducer reads words and writes symbols: insults (learned from labelled
texts, as whole words or word beginnings), violent verbs, targets, negations and
verbs of reported speech.  Small machines then read a clause's symbols.  They are
composed into one, whose state knows whether the clause addresses somebody, has
just negated something, or reports what another said, and which parts of a threat
it has met.  An insult adds its weight times the factors of the state it is met
in.  A threat counts once the verb has its target, before or after it.  The sum
over all clauses of the whole text becomes a probability by a logistic curve
fitted on labelled texts that had no part in learning the insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fit_logistic, labelled_sample

#: Labelled texts that a model is fitted on, at most.
SAMPLE_TEXTS = 12_000

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
OBJECT, POLITE, SPEAKER, BRING, AROUND = "object", "polite", "speaker", "bring", "around"
#: Function words of English, German, French and Spanish by the symbol they are read as.
WORDS = {
    # The verb's subject where they stand before it, its object behind it.
    TARGET: "you your yourself du tu toi tú usted ustedes",
    # The verb's object on either side, as in "te voy a matar".
    OBJECT: "dich dir euch te ti os t'",
    # The object before the verb if the speaker is the subject, as in "je vais vous tuer".
    POLITE: "sie vous",
    SPEAKER: "ich wir je j' nous",
    NEGATION: "not never no isn't aren't nicht kein keine nie ne n' pas jamais nunca jamás",
    REPORT: "said says wrote quoted reported claimed called sagte schrieb dit écrit dijo escribió",
    # "Ich bringe dich um": a threat in two parts around its target.
    BRING: "bring bringe bringen bringt",
    AROUND: "um",
}
#: Violent verbs: what their forms begin with, and how they end ("-" for nothing).
THREATS = {
    "kill murder": "- ed ing",
    "strangl": "e ed ing",
    "stab": "- bed bing",
    "hurt destroy beat shoot burn": "-",
    "töt umbring erwürg": "e en t",
    "schlagen erschießen erstechen umzubringen": "-",
    "tu frapp": "er erai era erons eront",
    "détrui": "re rai ra rons ront",
    "mat golpe": "ar aré ará aremos arán",
    "destru": "ir iré irá iremos irán",
}
_THREATS = [stem + end.strip("-") for stems, ends in THREATS.items() for stem in stems.split() for end in ends.split()]
_SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()} | dict.fromkeys(_THREATS, THREAT)
SYMBOLS = (INSULT, THREAT, *WORDS, OTHER)
#: A word, or what French elides before one: "d'idiot" is two words, "isn't" is one.
_WORD = re.compile(r"(?:[cdjlmnst]|(?:jus|lors|puis|quoi)?qu)'(?=[^\W\d_])|[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Machine:
    """A finite-state machine: ``steps`` from (state, symbol), else from (state, "other"), and the factor of each state.

    A step in ``threats`` completes a threat.
    """

    steps: dict[tuple, object]
    factors: dict[object, float]
    start: object = 0
    threats: frozenset[tuple] = frozenset()

    def step(self, state: object, symbol: str) -> object:
        return self.steps.get((state, symbol), self.steps.get((state, OTHER), state))


#: The two words after a negation are under it.
NEGATED = Machine({(k, NEGATION): 3 for k in range(4)} | {(k, OTHER): k - 1 for k in (1, 2, 3)}, {0: 1.0, 1: 0.4, 2: 0.4, 3: 0.4})
REPORTED = Machine({(0, REPORT): 1}, {0: 1.0, 1: 0.6})
ADDRESSED = Machine({(0, symbol): 1 for symbol in (TARGET, OBJECT, POLITE)}, {0: 1.0, 1: 1.3})
THREAT_WEIGHT = 2.0
#: Words between a verb and its target, and one more.
THREAT_REACH = 3


def _violence() -> Machine:
    """Finds violent verbs and their targets.

    A state says what is waited for (a target after a verb, a verb after its
    object, or "um" after "bring" and an object), for how many more words, and
    whether the speaker was named.
    """
    steps, threats = {}, set()
    waits = [(None, 0), *[(w, k) for w in ("target", "verb", "bring", "around") for k in range(1, THREAT_REACH + 1)]]
    for wait, left in waits:
        for speaker in (False, True):
            for symbol in SYMBOLS:
                target = symbol in (TARGET, OBJECT, POLITE)
                is_object = symbol == OBJECT or (symbol == POLITE and speaker)
                after = (wait, left - 1) if left > 1 else (None, 0)
                if (wait, symbol) in (("verb", THREAT), ("around", AROUND)) or (wait == "target" and target):
                    threats.add(((wait, left, speaker), symbol))
                    after = (None, 0)
                elif symbol == THREAT:
                    after = ("target", THREAT_REACH)
                elif symbol == BRING:
                    after = ("bring", THREAT_REACH)
                elif target:
                    after = ("around" if wait == "bring" else "verb", THREAT_REACH) if is_object else (None, 0)
                steps[(wait, left, speaker), symbol] = (*after, speaker or symbol == SPEAKER)
    return Machine(steps, {state: 1.0 for state, _ in steps}, (None, 0, False), frozenset(threats))


def compose(*machines: Machine) -> Machine:
    """One machine that runs all of them; a state's factor is the product of theirs."""
    start = tuple(m.start for m in machines)
    steps, factors, threats, waiting = {}, {}, set(), [start]
    while waiting:
        state = waiting.pop()
        if state in factors:
            continue
        factors[state] = math.prod(m.factors[s] for m, s in zip(machines, state))
        for symbol in SYMBOLS:
            steps[state, symbol] = after = tuple(m.step(s, symbol) for m, s in zip(machines, state))
            if any((s, symbol) in m.threats for m, s in zip(machines, state)):
                threats.add((state, symbol))
            waiting.append(after)
    return Machine(steps, factors, start, frozenset(threats))


CLAUSE = compose(NEGATED, REPORTED, ADDRESSED, _violence())


def words_of(text: str) -> list[str]:
    """Words of a lower-cased text, with elided ones on their own."""
    return _WORD.findall(text.replace("\u2019", "'"))


def beginnings(word: str) -> list[str]:
    """What a word may be recognised by: its first 3 to 8 letters, or all of it (marked by a final blank)."""
    return [word[:n] for n in range(3, min(len(word), 8) + 1)] + [word + " "]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights, and the logistic curve's constant and slope."""

    insults: dict[str, float]
    constant: float = 0.0
    slope: float = 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_heads"}

    @cached_property
    def _heads(self) -> ahocorasick.Automaton:
        """Finds insults and threats, without which a clause has no weight."""
        automaton = ahocorasick.Automaton()
        for head in {i.strip() for i in self.insults} | set(_THREATS) | set(WORDS[BRING].split()):
            automaton.add_word(head, len(head))
        automaton.make_automaton()
        return automaton

    def _insult_weight(self, word: str) -> float:
        return max((self.insults.get(b, 0.0) for b in beginnings(word)), default=0.0)

    def clause_score(self, clause: str) -> float:
        """Weight of one lower-cased clause."""
        state, score = CLAUSE.start, 0.0
        for word in words_of(clause):
            weight = self._insult_weight(word)
            symbol = INSULT if weight else _SYMBOLS.get(word, OTHER)
            if weight:
                score += weight * CLAUSE.factors[state]
            elif (state, symbol) in CLAUSE.threats:
                score += THREAT_WEIGHT * CLAUSE.factors[state]
            state = CLAUSE.step(state, symbol)
        return score

    def clause_scores(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Begin, end and weight of every clause of a lower-cased text that holds an insult or a threat."""
        done = 0
        for last, length in self._heads.iter(text):
            first = last - length + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            begin = max(text.rfind(c, done, first) for c in ".!?;:\n") + 1 or done
            end = m.start() if (m := _CLAUSE_END.search(text, last)) else len(text)
            yield begin, end, self.clause_score(text[begin:end])
            done = end

    def evidence(self, text: Column) -> Column:
        """Sum of the weights of all clauses; 0 for null and empty texts."""

        @F.arrow_udf("double")
        def total(texts: pa.Array) -> pa.Array:
            return pa.array([sum(s for *_, s in self.clause_scores((t.as_py() or "").lower())) for t in texts], pa.float64())

        return total(text)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic."""
        return 1 / (1 + F.exp(-(self.constant + self.slope * F.log1p(self.evidence(text)))))


def _word_table(sample: DataFrame) -> DataFrame:
    """For each word beginning: how many texts of either label have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                found[label].update({b for word in set(words_of((text.as_py() or "").lower())) for b in beginnings(word)})
            toxic = [found[1][b] for b in found[0]] + [n for b, n in found[1].items() if b not in found[0]]
            clean = list(found[0].values()) + [0] * (len(toxic) - len(found[0]))
            names = list(found[0]) + [b for b in found[1] if b not in found[0]]
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["part", "toxic", "clean"])

    counts = sample.select("text", "label").mapInArrow(count, "part string, toxic bigint, clean bigint")
    return counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that are much more frequent in toxic texts, with the logarithm of how much.

    A likelihood ratio test has to rule out chance even among a million
    beginnings, and all that pass are kept.  Longer beginnings are left out where a
    shorter one says as much.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    ratio = F.log(toxic / (sizes.get(1, 0) + 1)) - F.log(clean / (sizes.get(0, 0) + 1))
    both = F.col("toxic") + F.col("clean")
    surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    if not 0 < share < 1:
        return {}
    table = _word_table(sample).where("toxic > 0").select("part", ratio.alias("weight"), surprise.alias("surprise")).where("weight > 2 AND surprise > 30")
    insults: dict[str, float] = {}
    for part, weight, _ in sorted(table.collect(), key=lambda r: (len(r["part"]), r["part"])):
        if all(insults.get(b, 0) < weight - 0.5 for b in beginnings(part.strip()) if b != part):
            insults[part] = weight
    return insults


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit a model on documents that ``labels`` marks 0 or 1: two thirds teach the insults, the others the curve.

    At most SAMPLE_TEXTS labelled documents are read.  Without labels of both
    kinds every text gets the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE_TEXTS, id_column, text)
    model = ToxicityModel(learn_insults(sample.where("fold > 0")))
    rows = sample.where("fold = 0").select(F.log1p(model.evidence(F.col("text"))).alias("x"), "label").collect()
    values = np.array([(r["x"], r["label"]) for r in rows], float).reshape(-1, 2)
    constant, slope = fit_logistic(values[:, :1], values[:, 1])
    return ToxicityModel(model.insults, float(constant), float(slope))
