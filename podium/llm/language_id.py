"""Language identification with a byte convolutional network.

Texts are cut into windows of a fixed number of bytes. Filters of several
widths slide over a window, each keeps its strongest response, and a softmax
layer turns the responses into language probabilities. A text's prediction
is the mean over all its windows. The network is small, trained in numpy on
the driver from a bounded sample, and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import draw_by_class

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
#: ASCII characters other than letters count as one separator.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
#: Windows that are scored together; bounds the memory of a very long text.
BATCH = 512


def has_letter(text: str) -> bool:
    """True if a letter of any script is in ``text``; numerals such as ½ aren't letters."""
    return any(map(str.isalpha, text))


def windows(text: str) -> np.ndarray:
    """All of ``text`` as rows of ``WINDOW`` bytes, the last one padded with zeros."""
    data = text.lower().encode("utf-8", "replace").translate(SEPARATORS)
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, dtype=np.uint8)
    out[: len(data)] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(-1, WINDOW)


class ByteNetwork:
    """Filters as one table of byte weights per position, then a softmax layer."""

    def __init__(self, languages: list[str], seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def _responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = table[0][x[:, :places]]
            for k in range(1, len(table)):
                total += table[k][x[:, k : k + places]]
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, seed: int, rate: float = 0.01) -> None:
        """Adam on the cross-entropy. Only the strongest place of a filter gets a gradient."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 128):
                rows = order[at : at + 128]
                bytes_, pooled, places = x[rows], [], []
                for response in self._responses(bytes_):
                    place = response.argmax(axis=1)
                    places.append(place)
                    pooled.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
                raw = np.concatenate(pooled, axis=1)
                active = np.maximum(raw, 0)
                error = self._softmax(active)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (raw > 0)
                grads = []
                for i, place in enumerate(places):
                    grad, own = np.zeros_like(self.filters[i]), back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(len(grad)):
                        np.add.at(grad[k], (np.take_along_axis(bytes_, place + k, axis=1), np.arange(FILTERS)), own)
                    grads.append(grad)
                grads += [active.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, (m, v) in zip(weights, grads, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def prepare(self) -> None:
        """Tables for pairs of bytes, so that a filter takes half the look-ups."""
        first, second = np.divmod(np.arange(65536), 256)
        self.pairs = [
            [t[k][first] + t[k + 1][second] if k + 1 < len(t) else t[k] for k in range(0, len(t), 2)] for t in self.filters
        ]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        out = []
        for at in range(0, len(x), BATCH):
            part = x[at : at + BATCH]
            pair = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, self.pairs, strict=True):
                places, total = WINDOW - width + 1, None
                for i, table in enumerate(tables):
                    codes = pair if len(table) == 65536 else part
                    found = table.take(codes[:, 2 * i : 2 * i + places], axis=0)
                    total = found if total is None else np.add(total, found, out=total)
                pooled.append(total.max(axis=1))
            out.append(self._softmax(np.maximum(np.concatenate(pooled, axis=1), 0)))
        return np.concatenate(out) if out else np.empty((0, len(self.languages)))


def fit(
    labelled: DataFrame,
    max_documents: int = 1_000,
    least_documents: int = 100,
    epochs: int = 8,
    seed: int = 11,
) -> ByteNetwork | None:
    """Train on ``doc_id``, ``text`` and ``lang`` of at most ``max_documents``
    rows, drawn by a seeded hash, with all windows of each text. Rare languages
    get ``least_documents`` of them, or all they have. The limit bounds what
    reaches the driver. Rows without an id, a language or a letter are left
    out. Returns None if nothing is left.
    """
    take = F.udf(lambda text: windows(text).tobytes() if has_letter(text) else b"", "binary")
    usable = labelled.where("doc_id is not null and lang is not null and text is not null")
    ids = usable.groupBy("doc_id").agg(F.min("lang").alias("_lang"))
    drawn = draw_by_class(ids, "_lang", max_documents, least_documents, seed)[0].select("doc_id")
    # No more rows than max_documents, so they can go to every task.
    found = usable.join(F.broadcast(drawn), "doc_id").select("lang", take("text").alias("x"))
    rows = [r for r in found.collect() if r["x"]]
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    languages = sorted({r["lang"] for r in rows})
    parts = [np.frombuffer(r["x"], dtype=np.uint8).reshape(-1, WINDOW) for r in rows]
    y = np.repeat([languages.index(r["lang"]) for r in rows], [len(p) for p in parts])
    network = ByteNetwork(languages, seed)
    network.train(np.concatenate(parts), y, epochs, seed)
    return network


def predict(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its mean probability.

    All windows of a text count alike. A null text, one without a letter, and
    any text when there was nothing to learn from, gets ``und`` with score 0.
    Two existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def one(text: str | None, network: ByteNetwork | None) -> tuple[str, float]:
        if network is None or text is None or not has_letter(text):
            return UNDETERMINED, 0.0
        mean = network.probabilities(windows(text)).mean(axis=0)
        return network.languages[int(mean.argmax())], float(min(1.0, mean.max()))

    @F.pandas_udf("lang string, score double")
    def languages(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = shared.value
        if network is not None:
            network.prepare()
        for texts in frames:
            yield pd.DataFrame([one(x, network) for x in texts], columns=["lang", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(*columns, languages(F.col(text)).alias("lang_pred"))
    return found.select(*columns, F.col("lang_pred.lang").alias("lang_pred"), F.col("lang_pred.score").alias("lang_score"))
