"""Toxicity scores from a lexicon matched with spelling errors allowed.

The lexicon holds word beginnings that are far more common in toxic documents
than in others, with the log-ratio as weight; it is learned from reviewed
documents, so it covers whatever languages they are in. It is kept as a trie.
A Levenshtein automaton for one edit runs over the trie: a state is the set of
(trie node, edits so far) pairs that the letters read can lead to. States and
their arcs are built on first use and kept, so a word costs one dictionary
lookup per letter, and most words fail within a few letters.

Each match counts by its context: within quotation marks, or next to a word of
saying, it is more likely reported than meant, and counts less. A logistic model
over the matches of a document gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.quality import _sigmoid, reviewed
from govlens.llm.shared import fold, fresh, text_of
from govlens.sources.tables import read_table

#: Most reviewed documents, on average, that the fit looks at.
FIT_DOCUMENTS = 20_000
#: A document with at least this score is toxic.
TOXIC_SCORE = 0.5
#: Lexicon entries are at least this long; those of MISSPELT letters or more
#: may be matched with one letter changed, added, left out or swapped in.
SHORTEST, MISSPELT = 3, 5
#: Most lexicon entries; the strongest are kept.
LEXICON_ENTRIES = 2_000
#: Most letters of an entry. Words are matched by how they begin, so longer ones are
#: matched too.
LONGEST = 12

_WORD = re.compile(r"\w+")
_QUOTE = re.compile("[\"“”„«»]")
_SAYING = re.compile(r"\b(?:said|says|called|wrote|quote[sd]?|word|term)\b")
#: Characters on each side of a match that tell quotation from abuse, and what
#: a quoted match counts.
WINDOW, QUOTED = 40, 0.3


class FuzzyLexicon:
    """A weighted trie of word beginnings, searched with at most one edit."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.value: list[float] = [0.0]
        self.fuzzy: list[bool] = [False]
        for term, weight in weights.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.value.append(0.0)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
            self.value[node] = weight
            self.fuzzy[node] = len(term) >= MISSPELT
        start = self._closed({(0, 0)})
        self.states: list[frozenset] = [start]
        self.number: dict[frozenset, int] = {start: 0}
        self.arcs: list[dict[str, int]] = [{}]
        self.best: list[float] = [0.0]

    def __reduce__(self):
        return FuzzyLexicon, (self.weights,)

    def _closed(self, pairs: set) -> frozenset:
        """Add what leaving out one letter of an entry reaches."""
        skipped = {(child, 1) for node, edits in pairs if not edits and node for child in self.children[node].values()}
        return frozenset(pairs | skipped)

    def _follow(self, state: int, letter: str) -> int:
        """Build the arc of ``state`` for ``letter``; -1 if no entry can match."""
        pairs = set()
        for node, edits in self.states[state]:
            child = self.children[node].get(letter)
            if child is not None:
                pairs.add((child, edits))
            if not edits and node:  # the first letter must be right
                pairs.add((node, 1))
                pairs.update((other, 1) for other in self.children[node].values())
        reached = self._closed(pairs)
        if not reached:
            target = -1
        elif reached in self.number:
            target = self.number[reached]
        else:
            target = self.number[reached] = len(self.states)
            self.states.append(reached)
            self.arcs.append({})
            self.best.append(
                max(
                    (self.value[n] * (1 - 0.2 * e) for n, e in reached if not e or self.fuzzy[n]),
                    default=0.0,
                )
            )
        self.arcs[state][letter] = target
        return target

    def match(self, word: str) -> float:
        """Weight of the best entry that ``word`` begins with, 0 if none."""
        state, found = 0, 0.0
        for letter in word:
            target = self.arcs[state].get(letter)
            if target is None:
                target = self._follow(state, letter)
            if target < 0:
                break
            state = target
            if self.best[state] > found:
                found = self.best[state]
        return found


def match_features(text: str, lexicon: FuzzyLexicon, known: dict[str, float]) -> list[float]:
    """What the matches of one whole text add up to, each by its context.

    ``known`` keeps the weights of words seen before.
    """
    lowered = text.lower()
    words = _WORD.findall(lowered)
    hits = {}
    for word in set(words):
        weight = known.get(word)
        if weight is None:
            weight = known[word] = lexicon.match(word)
        if weight:
            hits[word] = weight
    if not hits:
        return [0.0, 0.0, 0.0, 0.0]
    counted, strongest, total = dict.fromkeys(hits, 0.0), 0.0, 0.0
    for found in _WORD.finditer(lowered):
        word = found.group()
        if word not in hits:
            continue
        before = lowered[max(0, found.start() - WINDOW) : found.start()]
        after = lowered[found.end() : found.end() + WINDOW]
        reported = (_QUOTE.search(before) and _QUOTE.search(after)) or _SAYING.search(before)
        here = hits[word] * (QUOTED if reported else 1.0)
        counted[word] = max(counted[word], here)
        strongest = max(strongest, here)
        total += here
    distinct = sum(counted.values())
    return [strongest, math.log1p(distinct), math.log1p(100 * total / (len(words) + 20)), distinct / len(set(words)) ** 0.5]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray

    def score(self, texts: Iterable[str], known: dict[str, float]) -> np.ndarray:
        rows = [match_features(t, self.lexicon, known) for t in texts]
        x = np.hstack([np.ones((len(rows), 1)), np.array(rows).reshape(len(rows), 4)])
        return _sigmoid(x @ self.weights)


def learn_lexicon(counts: pd.DataFrame, toxic: int, clean: int, most: int = LEXICON_ENTRIES) -> dict[str, float]:
    """Weighted word beginnings from their document counts (``term``,
    ``in_toxic``, ``in_clean``) in ``toxic`` and ``clean`` documents.

    An entry must be much more common in toxic documents than chance allows.
    A beginning that nearly always goes on with the same letter gives way to the
    longer one, so entries are whole words or stems. A longer entry is left out
    where a shorter one says as much. The ``most`` strongest entries are used.
    """
    if not toxic or not clean or not len(counts):
        return {}
    a, b = counts["in_toxic"].to_numpy(float), counts["in_clean"].to_numpy(float)
    both = (a + b) / (toxic + clean)
    error = np.sqrt(both * (1 - both) * (1 / toxic + 1 / clean)) + 1e-9
    weight = np.log(((a + 0.5) / (toxic + 1)) / ((b + 0.5) / (clean + 1)))
    keep = ((a / toxic - b / clean) / error >= 4.5) & (weight >= 1.5) & (a >= 3)
    longest: dict[str, float] = {}
    for term, count in zip(counts["term"][keep], a[keep]):
        longest[term[:-1]] = max(longest.get(term[:-1], 0.0), count)
    keep &= np.array([longest.get(t, 0.0) < 0.9 * n for t, n in zip(counts["term"], a)])
    chosen = sorted(zip(counts["term"][keep], weight[keep], a[keep]), key=lambda r: (-r[1] * math.sqrt(r[2]), r[0]))
    chosen = sorted(chosen[:most], key=lambda r: (len(r[0]), r[0]))
    lexicon: dict[str, float] = {}
    for term, value, _ in chosen:
        shorter = max((lexicon.get(term[:k], 0.0) for k in range(SHORTEST, len(term))), default=0.0)
        if value > shorter + 0.5:
            lexicon[term] = float(value)
    return lexicon


def _beginnings(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """Partial document counts of all word beginnings of up to ``longest`` letters, by label."""
    for rows in batches:
        counts = (Counter(), Counter())
        for text, label in zip(rows["text"], rows["label"]):
            words = set(_WORD.findall(text.lower()))
            counts[label].update({w[:k] for w in words for k in range(SHORTEST, min(len(w), longest) + 1)})
        terms = sorted(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame(
            {"term": terms, "in_toxic": [counts[1][t] for t in terms], "in_clean": [counts[0][t] for t in terms]}
        )


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression with a constant, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = FIT_DOCUMENTS,
    folds: int = 5,
    most_entries: int = LEXICON_ENTRIES,
    longest: int = LONGEST,
) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Documents of fold 0 are never looked at. About ``sample`` reviewed
    documents, chosen by a hash of the id, are used: Spark counts their word
    beginnings, and only those common enough to qualify reach the driver. The lexicon
    has at most ``most_entries`` of them, each of at most ``longest`` letters. A
    document whose labels disagree counts as toxic if at least half say so.
    Without reviewed documents of both kinds no word is toxic.
    """
    known = reviewed(labels, "toxic").where(fold(F.col("doc_id"), folds) != 0)
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) < int(share * 1_000_000))
    used = docs.select("doc_id", text_of().alias("text")).join(known, "doc_id").select("text", "label")
    sizes = {r["label"]: r["count"] for r in used.groupBy("label").count().collect()}
    counts = (
        used.mapInPandas(lambda batches: _beginnings(batches, longest), "term string, in_toxic long, in_clean long")
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        # A term that qualifies is at least four times as common in toxic documents.
        .where((F.col("in_toxic") >= 3) & (F.col("in_toxic") * sizes.get(0, 0) >= 4 * F.col("in_clean") * sizes.get(1, 0)))
        .toPandas()
    )
    lexicon = FuzzyLexicon(learn_lexicon(counts, sizes.get(1, 0), sizes.get(0, 0), most_entries))

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict[str, float] = {}
        for part in texts:
            yield part.map(lambda t: match_features(t, lexicon, seen))

    features.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    rows = used.select(features("text").alias("features"), "label").toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel(lexicon, np.array([-5.0, 0, 0, 0, 0]))
    return ToxicityModel(lexicon, fit_logistic(np.array(rows["features"].tolist()), rows["label"].to_numpy(float)))


#: Distinct words whose weight a task remembers before it starts afresh.
KNOWN_WORDS = 500_000


def toxicity_scores(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic. A null text
    scores as an empty one. An existing column called ``name`` is replaced."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for part in texts:
            yield pd.Series(model.score(part, known), dtype=float)
            if len(known) > KNOWN_WORDS:
                known.clear()

    score.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(name, F.pandas_udf(score, "double")(text_of()))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The documents whose toxicity score stays below ``threshold``, columns unchanged."""
    name = fresh(docs, "toxicity_score")
    return toxicity_scores(docs, fit_toxicity(docs, labels), name).where(F.col(name) < threshold).drop(name)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
