"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF
vectors; the nearest ones vote, each with more weight the nearer it is. How
often a share of toxic votes is right is learnt from the examples themselves,
each voted on by the others, so that a score is a probability.
Words and word beginnings that mark the toxic examples form the vocabulary.
One constant component stands for everything else in a text, so that a lone
ambiguous word doesn't look like a text full of them.

The examples are few and bounded by a parameter. They lie in an inverted
index whose postings are cut into blocks; the largest weight of each term in
each block bounds what the block can reach, so most blocks are skipped and
the neighbours are still exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import draw_by_class, reliable

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of so many letters count as terms of their own, for inflected words.
STEM_LETTERS = (5, 7)
#: Weight of the constant component.
REST_WEIGHT = 3.0
#: Chi-square value, at one degree of freedom, from which a term marks the toxic examples.
LEAST_CHI_SQUARE = 20.0
#: Examples in a block of the index.
BLOCK = 64
#: White-space separated strings whose terms a worker keeps.
CACHED_STRINGS = 500_000


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, the latter with a star."""
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) > n)]


class TermReader(dict):
    """Vocabulary terms by white-space separated string, filled on demand."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, string: str) -> tuple[int, ...]:
        if len(self) > CACHED_STRINGS:
            self.clear()
        found = (self.vocabulary.get(t) for w in WORD.findall(string) for t in word_terms(w))
        self[string] = terms = tuple(i for i in found if i is not None)
        return terms

    def counts(self, text: str | None) -> Counter[int]:
        return Counter(chain.from_iterable(map(self.__getitem__, (text or "").lower().split())))


Vector = tuple[np.ndarray, np.ndarray]


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


@dataclass
class Neighbours:
    """Labelled example vectors in a block-max inverted index.

    Examples with equal vectors share an entry, so they always vote together
    and no tie needs breaking.
    """

    vocabulary: dict[str, int]
    idf: np.ndarray
    neighbours: int
    prior: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def vector(self, counts: Counter[int]) -> Vector:
        """Terms and unit-length TF-IDF weights; the constant component is last."""
        terms = np.array([*sorted(counts), len(self.vocabulary)])
        tf = 1 + np.log([counts[i] for i in terms[:-1].tolist()] or np.empty(0))
        weights = np.append(tf * self.idf[terms[:-1]], REST_WEIGHT)
        return terms, weights / np.linalg.norm(weights)

    def index(self, examples: list[tuple[int, int, Counter[int]]]) -> None:
        """Lay out the postings of (id, label, term counts). Entries with like
        terms share blocks, which keeps the bounds tight."""
        entries: dict[tuple, list[tuple[int, int]]] = {}
        for name, label, counts in examples:
            entries.setdefault(tuple(sorted(counts.items())), []).append((name, label))
        order = sorted(entries)
        self.names = np.array([min(entries[k])[0] for k in order], dtype=np.int64)
        self.size = np.array([len(entries[k]) for k in order], dtype=np.float64)
        self.toxic = np.array([sum(label for _, label in entries[k]) for k in order]) / np.maximum(self.size, 1)
        self.prior = float(self.toxic @ self.size / max(1.0, self.size.sum()))
        blocks = -(-len(order) // BLOCK)
        self.most = np.zeros((len(self.vocabulary) + 1, blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in self.most]
        for at, key in enumerate(order):
            for term, weight in zip(*self.vector(Counter(dict(key))), strict=True):
                postings[term].append((at, weight))
                self.most[term, at // BLOCK] = max(self.most[term, at // BLOCK], weight)
        self.entries = [np.array([a for a, _ in p], dtype=np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.starts = [np.searchsorted(x, np.arange(blocks + 1) * BLOCK) for x in self.entries]
        self.seen: dict[tuple, tuple[float, list]] = {}
        self._calibrate([Counter(dict(key)) for key in order])

    def _calibrate(self, entries: list[Counter[int]]) -> None:
        """Fit the probability of label 1 to the votes of the other examples: a
        logistic curve over the log odds, held near the plain share by one
        pseudo-example's worth of doubt."""
        if not 0 < self.prior < 1:
            return
        rows = []
        for at, counts in enumerate(entries):
            best, cosines = self.nearest(*self.vector(counts))
            toxic = round(self.toxic[at] * self.size[at])
            for label, number in ((1, toxic), (0, self.size[at] - toxic)):
                if number:
                    rows.append((_log_odds(self.share(best, cosines, at, label)), label, number))
        x, label, number = np.array(rows, dtype=np.float64).T
        x, fit, plain = np.stack((x, np.ones(len(x)))), np.array([1.0, 0.0]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-fit @ x))
            step = np.linalg.solve((x * number * p * (1 - p)) @ x.T + np.eye(2), x @ (number * (label - p)) - (fit - plain))
            fit = fit + step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        if fit[0] > 0:
            self.slope, self.offset = fit.tolist()

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> Vector:
        """The nearest entries, until they hold enough examples, and their cosines."""
        bound = weights @ self.most[terms]
        best, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            # A hair's breadth for rounding: a bound is summed in another order.
            if len(best) and self.size[best].sum() >= self.neighbours and bound[block] < cosines[-1] - 1e-9:
                break
            own = np.zeros(min(BLOCK, len(self.names) - block * BLOCK))
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                a, b = self.starts[term][block : block + 2]
                if b > a:
                    own[self.entries[term][a:b] - block * BLOCK] += weight * self.weights[term][a:b]
            best = np.concatenate((best, block * BLOCK + np.arange(len(own))))
            cosines = np.concatenate((cosines, own))
            keep = np.lexsort((best, -cosines))
            keep = keep[: int(np.searchsorted(np.cumsum(self.size[best[keep]]), self.neighbours)) + 1]
            best, cosines = best[keep], cosines[keep]
        return best, cosines

    def share(self, best: np.ndarray, cosines: np.ndarray, own: int = -1, label: int = 0) -> float:
        """The share of toxic votes among entries; one example of ``own`` with
        this ``label`` doesn't vote."""
        number, toxic = self.size[best], self.toxic[best]
        if (at := np.flatnonzero(best == own)).size:
            toxic[at] = (toxic[at] * number[at] - label) / np.maximum(number[at] - 1, 1)
            number[at] -= 1
        # The last entry only fills up what is missing.
        number[-1] = min(number[-1], max(1.0, self.neighbours - number[:-1].sum()))
        votes = number / (1.05 - np.minimum(cosines, 1))
        # One vote of middling weight stands for the share among all examples.
        return float((votes @ toxic + self.prior) / (votes.sum() + 1))

    def score(self, counts: Counter[int]) -> tuple[float, list[dict]]:
        """The probability of label 1, and the three nearest entries."""
        if not len(self.names):
            return 0.0, []
        key = tuple(sorted(counts.items()))
        if key not in self.seen:
            if len(self.seen) > CACHED_STRINGS // 10:
                self.seen.clear()
            best, cosines = self.nearest(*self.vector(counts))
            odds = self.slope * _log_odds(self.share(best, cosines)) + self.offset
            evidence = [
                {"example": int(self.names[i]), "toxic": float(self.toxic[i]), "cosine": float(c)}
                for i, c in zip(best[:3], cosines, strict=False)
            ]
            self.seen[key] = float(1 / (1 + np.exp(-odds))), evidence
        return self.seen[key]


def _marking_terms(examples: DataFrame, most: int) -> dict[str, int]:
    """The terms that stand in toxic examples more often than chance has it."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                found[label].update({t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)})
        for label, terms in found.items():
            rows = list(terms.items())
            for at in range(0, len(rows), 50_000):
                yield pd.DataFrame(rows[at : at + 50_000], columns=["term", "texts"]).assign(label=label)

    toxic, all_ = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    by_term = (
        examples.mapInPandas(count, "term string, texts long, label int")
        .groupBy("term")
        .agg(F.sum(F.col("texts") * F.col("label")).alias("toxic"), F.sum("texts").alias("texts"))
    )
    expected = F.col("texts") * (toxic / max(all_, 1))
    chi = F.pow(F.col("toxic") - expected, 2) / expected * all_ / (all_ - F.col("texts") + 0.5)
    marking = by_term.where((F.col("toxic") >= 3) & (F.col("toxic") > expected)).withColumn("chi", chi)
    kept = marking.where(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "term").limit(most)
    return {r["term"]: i for i, r in enumerate(kept.collect())}


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    least_examples: int = 1_000,
    max_terms: int = 2_000,
    neighbours: int = 31,
    seed: int = 5,
) -> Neighbours:
    """Index labelled examples: ``docs`` has ``doc_id`` and ``text``, ``labels``
    has ``doc_id`` and ``label`` (0 or 1).

    At most ``max_examples`` labels are used, drawn by a seeded hash, with
    ``least_examples`` of the rarer label or all there are; probabilities are
    put right for the share that this changes. At
    most ``max_terms`` terms; both bound what reaches the driver. Document
    frequencies come from every text. Null ids and labels are left out.
    """
    drawn = labels.where("label is not null and doc_id is not null")
    drawn = drawn.select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    drawn, sizes, taken = draw_by_class(drawn, "label", max_examples, least_examples, seed)
    # No more rows than max_examples, so they can go to every task.
    examples = reliable(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").repartition(16))
    vocabulary = _marking_terms(examples, max_terms)

    def frequencies(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, found, texts = TermReader(vocabulary), Counter(), 0
        for frame in frames:
            texts += len(frame)
            for text in frame["text"]:
                found.update(reader.counts(text).keys())
        yield pd.DataFrame({"term": [*found, -1], "texts": [*found.values(), texts]})

    by_term = docs.select("text").mapInPandas(frequencies, "term int, texts long").groupBy("term").agg(F.sum("texts"))
    texts = dict(map(tuple, by_term.collect()))
    there = np.array([texts.get(i, 0) for i in range(len(vocabulary))], dtype=np.float64)
    idf = np.log((1 + texts.get(-1, 0)) / (1 + there))

    @F.pandas_udf("array<struct<term: int, n: int>>")
    def terms_of(column: pd.Series) -> pd.Series:
        reader = TermReader(vocabulary)
        return pd.Series([[{"term": i, "n": n} for i, n in reader.counts(x).items()] for x in column])

    rows = examples.select("doc_id", "label", terms_of("text")).collect()
    model = Neighbours(vocabulary, idf, neighbours)
    model.index([(r[0], r[1], Counter({t["term"]: t["n"] for t in r[2]})) for r in rows])
    if len(sizes) == 2:
        model.offset += float(np.log(sizes[1] / taken[1]) - np.log(sizes[0] / taken[0]))
    return model


def score(docs: DataFrame, model: Neighbours, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``evidence``: the three nearest
    examples, the share of toxic ones among their equals, and their cosines. Two columns of these names are
    replaced. Only the text is read. Null and empty texts get the score of a
    text without telling words; without any examples every score is 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, evidence array<struct<example: long, toxic: double, cosine: double>>"

    @F.pandas_udf(schema)
    def scores(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        reader = TermReader(model.vocabulary)
        for texts in frames:
            yield pd.DataFrame([model.score(reader.counts(x)) for x in texts], columns=["score", "evidence"])

    columns = [c for c in docs.columns if c not in ("toxicity", "evidence")]
    scored = docs.select(*columns, scores(F.col(text)).alias("toxicity"))
    return scored.select(*columns, F.col("toxicity.score").alias("toxicity"), "toxicity.evidence")
