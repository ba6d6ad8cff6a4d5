"""Cross-entropy difference between two language models.

One model is trained on a target corpus, such as texts rated good, the other
on the background it is to be told from. A text scores the mean difference
of their losses per token: the lower, the more it resembles the target.

Tokens are bytes, so both models share one closed vocabulary and no token is
unknown to either. The models are interpolated trigram models with equal
smoothing. Background counts are scaled to the size of the target, so that
smoothing weighs alike in both and a larger corpus isn't an advantage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pseudo-counts that the shorter context adds to each longer one.
SMOOTHING = 2.0
#: Stands before and after every text; it can't occur in one as UTF-8.
EDGE = b"\xff"
#: Bytes that are counted in one go.
CHUNK = 4_000_000


def _codes(data: np.ndarray, symbols: int = 256) -> np.ndarray:
    data = data.astype(np.int32)
    return (data[:-2] * symbols + data[1:-1]) * symbols + data[2:]


def trigram_counts(texts: DataFrame) -> DataFrame:
    """``code`` and ``n`` for every byte trigram in the column ``text``.

    Each task hands on one row per trigram it has seen, at most 256 ** 3.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        parts: list[bytes] = []
        size = 0

        def flush() -> pd.Series:
            codes, n = np.unique(_codes(np.frombuffer(b"".join(parts), np.uint8)), return_counts=True)
            parts.clear()
            return total.add(pd.Series(n, index=codes), fill_value=0)

        for frame in frames:
            for text in frame["text"]:
                data = EDGE * 2 + (text or "").encode("utf-8", "replace") + EDGE
                parts.append(data)
                size += len(data)
                if size > CHUNK:
                    total, size = flush(), 0
        if parts:
            total = flush()
        yield pd.DataFrame({"code": total.index.astype("int32"), "n": total.to_numpy().astype("int64")})

    return texts.select("text").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Models:
    """Losses in bits by trigram over a shared vocabulary of the bytes seen."""

    symbol: np.ndarray
    symbols: int
    target: np.ndarray
    background: np.ndarray

    def losses(self, text: str | None) -> tuple[int, float, float]:
        """Tokens (the end counts as one) and mean losses of a text."""
        data = np.frombuffer(EDGE * 2 + (text or "").encode("utf-8", "replace") + EDGE, np.uint8)
        target = background = 0.0
        for at in range(0, len(data) - 2, CHUNK):
            codes = _codes(self.symbol[data[at : at + CHUNK + 2]], self.symbols)
            target += float(self.target[codes].sum(dtype=np.float64))
            background += float(self.background[codes].sum(dtype=np.float64))
        return len(data) - 2, target / (len(data) - 2), background / (len(data) - 2)


def _losses(counts: np.ndarray, size: float) -> np.ndarray:
    """-log2 p(c | a, b) from trigram counts scaled to ``size`` tokens."""
    symbols = len(counts)
    counts = counts * (size / max(counts.sum(), 1.0))
    one = counts.sum(axis=(0, 1))
    p = (one + 1 / symbols) / (one.sum() + 1)
    for context in (counts.sum(axis=0), counts):
        p = (context + SMOOTHING * p) / (context.sum(axis=-1, keepdims=True) + SMOOTHING)
    return -np.log2(p).astype(np.float32).ravel()


def fit(target: DataFrame, background: DataFrame) -> Models:
    """Train both models on the column ``text``, over every row of both tables.

    Only summed counts reach the driver, one row per trigram.
    """
    tables = [trigram_counts(x).toPandas() for x in (target, background)]
    seen = np.zeros(256, dtype=bool)
    seen[EDGE[0]] = True
    for table in tables:
        for shift in (0, 8, 16):
            seen[(table["code"].to_numpy() >> shift) & 255] = True
    # The last symbol stands for bytes that neither corpus has.
    symbols = int(seen.sum()) + 1
    symbol = np.where(seen, np.cumsum(seen) - 1, symbols - 1).astype(np.int32)
    cubes = []
    for table in tables:
        code, cube = table["code"].to_numpy(), np.zeros((symbols,) * 3)
        cube[symbol[code >> 16], symbol[code >> 8 & 255], symbol[code & 255]] = table["n"]
        cubes.append(cube)
    size = float(cubes[0].sum())
    return Models(symbol, symbols, _losses(cubes[0], size), _losses(cubes[1], size))


def score(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, ``target_loss``, ``background_loss`` (mean bits
    per token) and ``difference``, the first loss minus the second.

    Null counts as the empty text, which is one token long: its end. Existing
    columns of these names are replaced. If the target is empty, its model
    knows nothing and finds every token equally likely.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("tokens long, target_loss double, background_loss double")
    def losses(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            yield pd.DataFrame([shared.value.losses(x) for x in texts], columns=["tokens", "target_loss", "background_loss"])

    new = ["tokens", "target_loss", "background_loss", "difference"]
    columns = [c for c in docs.columns if c not in new]
    scored = docs.select(*columns, losses(F.col(text)).alias("tokens")).select(*columns, "tokens.*")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
