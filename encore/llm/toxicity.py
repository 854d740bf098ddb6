"""Score toxic language by clauses, with a weighted finite-state grammar.

Small transducers each know one thing: who announces which act against whom,
whom an insult means, what negation takes back and what is only reported
speech. Composed, they read a clause once and give its weight. The words
that count as insults or threats, and their weights, are learned from
labelled texts beside a short list of common ones.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, fold, labelled_texts, text_or_empty

#: Words known before any training.
INSULTS = ("idiot", "idiots", "moron", "morons", "loser", "losers", "scum", "stupid", "pathetic", "worthless", "disgusting", "imbecile", "retard", "bastard", "asshole", "bitch")
THREATS = ("kill", "hurt", "destroy", "stab", "strangle", "murder")
TARGETS = ("you", "your", "you're", "yourself", "he", "she", "they", "them", "these", "those")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "don't", "won't", "wasn't")
REPORTS = ("said", "says", "wrote", "called", "quoted", "quote", "reported")
SPEAKERS = ("i", "we", "i'm", "we're")
INTENTS = ("will", "shall", "gonna", "going", "must", "i'll", "we'll")

INSULT, THREAT, TARGET, NEGATION, REPORT, SPEAKER, INTENT, OTHER = "insult", "threat", "target", "negation", "report", "speaker", "intent", "other"
#: An insult or threat that a transducer has weakened.
DENIED, QUOTED = "denied", "quoted"
#: A target behind an insult or threat; it counts as much as a share of that.
HIT = "hit"
KINDS = (INSULT, THREAT, TARGET, NEGATION, REPORT, SPEAKER, INTENT, OTHER, DENIED, QUOTED, HIT)

#: Labelled texts used for fitting, and all their characters together: a bound on the driver's memory.
TRAINING_TEXTS = 10_000
TRAINING_CHARACTERS = 60_000_000
#: A learned word needs this many texts, and this share of toxic ones among them.
LEAST_TEXTS = 8
LEAST_SHARE = 0.8
STEMS = (4, 5, 6)
KNOWN_WEIGHT = 3.0
CACHED_WORDS = 500_000

#: (state, kind read) to (next state, kind written, factor on the word's weight)
Transducer = dict[tuple, tuple[object, str, float]]


def threats() -> Transducer:
    """Tells a threat (speaker, intent, act, target) from other uses of its verb.

    An announced act counts twice, and again with a target up to two words
    behind it. Without a speaker's intent, a target adds half.
    """
    next_state = {"announced 2": "announced 1", "act 2": "act 1", "intent 2": "intent 1"}
    rules: Transducer = {}
    for state in ("start", "speaker", "intent 2", "intent 1", "announced 2", "announced 1", "act 2", "act 1"):
        for kind in KINDS:
            rules[state, kind] = (next_state.get(state, "start"), kind, 1.0)
        rules[state, SPEAKER] = ("speaker", SPEAKER, 1.0)
        rules[state, THREAT] = ("announced 2", THREAT, 2.0) if state.startswith("intent") else ("act 2", THREAT, 1.0)
        if state.startswith(("announced", "act")):
            rules[state, TARGET] = ("start", HIT, 1.0 if state.startswith("announced") else 0.5)
    rules["speaker", INTENT] = ("intent 2", INTENT, 1.0)
    return rules


def insults() -> Transducer:
    """Strengthens an insult whose target follows within two words, as in "what an idiot you are"."""
    rules: Transducer = {(left, kind): (max(0, left - 1), kind, 1.0) for left in range(3) for kind in KINDS}
    for left in range(3):
        rules[left, INSULT] = (2, INSULT, 1.0)
        if left:
            rules[left, TARGET] = (0, HIT, 0.5)
    return rules


def negation() -> Transducer:
    """Weakens an insult or threat up to three words behind a negation."""
    rules: Transducer = {}
    for left in range(4):
        for kind in KINDS:
            rules[left, kind] = (max(0, left - 1), kind, 1.0)
        rules[left, NEGATION] = (3, NEGATION, 1.0)
        if left:
            for kind in (INSULT, THREAT):
                rules[left, kind] = (left - 1, DENIED, 0.6)
    return rules


def reported_speech() -> Transducer:
    """Weakens what follows a verb of speaking in the same clause."""
    rules: Transducer = {(state, kind): (state, kind, 1.0) for state in (0, 1) for kind in KINDS}
    rules[0, REPORT] = (1, REPORT, 1.0)
    for kind in (INSULT, THREAT, DENIED):
        rules[1, kind] = (1, QUOTED, 0.6)
    return rules


def targets() -> Transducer:
    """Strengthens an insult behind the person it is aimed at; before a threat's verb, that person is the one who acts."""
    rules: Transducer = {(state, kind): (state, kind, 1.0) for state in (0, 1) for kind in KINDS}
    rules[0, TARGET] = (1, TARGET, 1.0)
    rules[1, INSULT] = (1, INSULT, 1.5)
    return rules


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what `first` writes to `second`; weights multiply."""
    rules: Transducer = {}
    for (a, kind), (next_a, written, weight) in first.items():
        for b in {state for state, _ in second}:
            next_b, result, factor = second[b, written]
            rules[(a, b), kind] = ((next_a, next_b), result, weight * factor)
    return rules


def grammar() -> Transducer:
    return reduce(compose, (threats(), insults(), negation(), reported_speech(), targets()))


class ClauseScorer:
    """Adds up the weights of all clauses of a text."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.rules, self.start = weights, grammar(), (((("start", 0), 0), 0), 0)
        self.kinds = dict.fromkeys(INSULTS, INSULT) | dict.fromkeys(THREATS, THREAT)
        self.kinds |= dict.fromkeys(TARGETS, TARGET) | dict.fromkeys(NEGATIONS, NEGATION) | dict.fromkeys(REPORTS, REPORT)
        self.kinds |= dict.fromkeys(SPEAKERS, SPEAKER) | dict.fromkeys(INTENTS, INTENT)
        self.words: dict[str, tuple[str, float]] = {}
        self.harmless: set[str] = set()

    def read(self, word: str) -> tuple[str, float]:
        """The kind and weight of a word as it stands in a text."""
        plain = word.lower().strip(PUNCTUATION)
        kind = self.kinds.get(plain, OTHER)
        if kind not in (INSULT, THREAT, OTHER):
            return kind, 0.0
        weight = max((self.weights.get(feature, 0.0) for feature in features(plain)), default=0.0)
        if weight == 0.0 and kind != OTHER:
            weight = KNOWN_WEIGHT if kind == INSULT else KNOWN_WEIGHT / 4
        return (INSULT if kind == OTHER and weight else kind), weight

    def clause(self, words: list[str]) -> float:
        state, total, last = self.start, 0.0, 0.0
        for word in words:
            if word.lower().startswith(("i'll", "we'll")):
                state = self.rules[state, SPEAKER][0]
            kind, weight = self.read(word)
            state, written, factor = self.rules[state, kind]
            if weight:
                last = weight * factor
                total += last
            elif written == HIT:
                total += last * factor
        return total

    def evidence(self, text: str) -> float:
        """The summed weight of the clauses that hold an insult or threat."""
        words = text.split()
        new = set(words) - self.harmless
        loaded = {word for word in new if self.read(word)[1]}
        if len(self.harmless) > CACHED_WORDS:
            self.harmless.clear()
        self.harmless |= new - loaded
        if not loaded:
            return 0.0
        total, done = 0.0, -1
        for i, word in enumerate(words):
            if i > done and word in loaded:
                first = i
                while first > done + 1 and words[first - 1][-1] not in CLAUSE_ENDS:
                    first -= 1
                done = i
                while done + 1 < len(words) and words[done][-1] not in CLAUSE_ENDS:
                    done += 1
                total += self.clause(words[first : done + 1])
        return total


PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_/\\"
CLAUSE_ENDS = ".,;:!?"


def features(plain: str) -> list[str]:
    """A word and its stems, which end in a hyphen."""
    return [plain, *(plain[:n] + "-" for n in STEMS if len(plain) > n)] if plain else []


def distinct_texts(samples: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Leave out most near copies of earlier texts: those with the same smallest shingle hash."""
    seen, kept = set(), []
    for text, label in samples:
        words = text.encode("utf-8", "surrogatepass").split()
        shingles = {b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        marks = {(start, min(zlib.crc32(s, start) for s in shingles)) for start in (1, 2)}
        if not marks & seen:
            kept.append((text, label))
        seen |= marks
    return kept


def learn(samples: list[tuple[str, int]]) -> tuple[dict[str, float], float, float]:
    """Weights of words and stems that mark toxic texts, and the slope and offset that turn evidence into a probability."""
    samples = distinct_texts(samples)
    found = [({f for word in set(text.lower().split()) for f in features(word.strip(PUNCTUATION))}, label) for text, label in samples if label]
    toxic = Counter(feature for present, _ in found for feature in present)
    toxic = Counter({feature: n for feature, n in toxic.items() if n >= LEAST_TEXTS})
    clean: Counter = Counter()
    for text, label in samples:
        if not label:
            clean.update({f for word in set(text.lower().split()) for f in features(word.strip(PUNCTUATION)) if f in toxic})
    weights = {f: math.log((n + 0.5) / (clean[f] + 0.5)) for f, n in toxic.items() if n >= LEAST_SHARE * (n + clean[f])}
    scorer = ClauseScorer(weights)
    evidence = np.log1p([scorer.evidence(text) for text, _ in samples])
    return weights, *logistic(evidence, np.array([label for _, label in samples], float))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit, held back a little so that separable data stay finite."""
    slope, offset = 1.0, -2.0
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        w = p * (1 - p)
        pull = np.array([((y - p) * x).sum() - 0.1 * slope, (y - p).sum() - 0.1 * (offset + 2)])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, pull), -1, 1)
        slope, offset = slope + step[0], offset + step[1]
    return float(slope), float(offset)


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> Column:
    """Learn from the labels of `docs` outside the held-out fold; returns the column that scores a text from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(labelled_texts(docs, labels, "toxic", folds, held_out, TRAINING_TEXTS, TRAINING_CHARACTERS)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, slope, offset = shared.value
        scorer = ClauseScorer(weights)
        for texts in batches:
            evidence = np.log1p(np.array([scorer.evidence(text.as_py()) for text in texts], float))
            yield pa.array(1 / (1 + np.exp(-(slope * evidence + offset))), pa.float64())

    bound_text_batches(docs.sparkSession)
    return score(text_or_empty())


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, threshold: float = 0.5) -> DataFrame:
    """Score every whole text for toxicity.

    Returns one row per row of `docs`: doc_id, held_out (whether the label
    was kept from the learning), score and predicted. Null and empty texts
    hold no clause and get the lowest score. Repeated rows are scored alike,
    null IDs are not held out, an empty table gives no rows, and without
    labels only the listed common words count. Other columns are ignored.
    """
    held = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity(docs, labels, folds, held_out).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
