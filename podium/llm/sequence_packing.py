"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only if they are longer than a sequence. The pieces are
packed by exact complements: sums of one, two and three lengths are looked up
that fill the gap beside a long piece to the last token, and used as often as
pieces of these lengths are left. What remains is packed by best fit.

Pieces of one length are interchangeable, so the plan is made on the number
of pieces per length, at most one number per token of a sequence, and then
dealt out to the pieces by their place within their length.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import rank_in_class, reliable

SEQUENCE_TOKENS = 1024
#: How byte-level tokenizers split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = "doc_id long, piece int, start long, length long, ids binary"


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks ``rank_file`` lists; once per worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding(rank_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, rank_file: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers. The end-of-text
    marker is one token wherever it stands."""
    return encoding(rank_file).encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


def tokenised_pieces(
    docs: DataFrame,
    rank_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Documents as token ids, cut to fit a sequence.

    Each document ends with ``end_id``. One longer than ``sequence_tokens``
    is cut into full pieces; the first one takes the remainder. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers). Null texts are
    empty: one piece that holds the end only.
    """

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), 256):
                part, rows = frame.iloc[at : at + 256], []
                for doc, body in zip(part["doc_id"], part["text"], strict=True):
                    ids = token_ids(body, rank_file) + end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % sequence_tokens + 1, n + 1, sequence_tokens)]
                    rows += [(doc, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(encode, PIECES)


def plan_sequences(counts: Mapping[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings for sequences: the lengths side by side, and how many
    sequences take them. Uses every piece of ``counts`` (length: number) once."""
    free = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    plan = []
    for length in range(sequence_tokens, 0, -1):
        while free[length]:
            free[length] -= 1  # the piece itself isn't there to fill its own gap
            filling = _exact_filling(free, sequence_tokens - length)
            free[length] += 1
            if filling is None:
                break
            lengths = (length, *filling)
            times = min(int(free[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                free[x] -= times
            plan.append((lengths, times))
    return plan + _best_fit(free, sequence_tokens)


def _exact_filling(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    if gap == 0:
        return ()
    if free[gap]:
        return (gap,)
    there = free[: gap + 1] > 0

    def pair(total: int, most: int) -> tuple[int, int] | None:
        longer = np.arange((total + 1) // 2, min(total - 1, most) + 1)
        good = longer[there[longer] & there[total - longer]] if len(longer) else longer
        if len(good) and good[0] * 2 == total and free[good[0]] < 2:
            good = good[1:]
        return (int(good[-1]), total - int(good[-1])) if len(good) else None

    if two := pair(gap, gap - 1):
        return two
    for first in np.flatnonzero(there)[::-1].tolist():
        if first * 3 < gap:
            break
        if (two := pair(gap - first, first)) and free[first] >= 1 + two.count(first):
            return (first, *two)
    return None


def _best_fit(free: np.ndarray, sequence_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest piece first into the fullest sequence that still has room."""
    gaps: list[int] = []
    filled: defaultdict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = sequence_tokens - sum(lengths)
        if not filled[gap]:
            insort(gaps, gap)
        filled[gap].append((lengths, times))

    for length in np.flatnonzero(free)[::-1].tolist():
        left = int(free[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                # No room: new sequences, each filled with this length as far as it goes.
                each = min(left, sequence_tokens // length)
                put((length,) * each, left // each)
                left %= each
                continue
            gap = gaps[at]
            lengths, times = filled[gap].pop()
            if not filled[gap]:
                gaps.pop(at)
            used = min(times, left)
            if times > used:
                put(lengths, times - used)
            put((*lengths, length), used)
            left -= used
    return [x for group in filled.values() for x in group]


def pack(pieces: DataFrame, order: list[str], sequence_tokens: int = SEQUENCE_TOKENS, seed: int = 23) -> DataFrame:
    """``pieces`` with a place in a sequence: ``sequence_id``, ``offset``.

    ``pieces`` has a ``length`` from 1 to ``sequence_tokens``; ``order`` names
    columns that tell its rows apart. The pieces of a sequence follow one
    another without a gap from offset 0. Two existing columns of these names
    are replaced. An empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # At most one row per length, so the plan fits the driver at any input size.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: defaultdict[int, int] = defaultdict(int)
    first = 0
    for lengths, times in plan_sequences(counts, sequence_tokens):
        offset = 0
        for length in lengths:
            slots[length].append((used[length], first, offset))
            used[length] += times
            offset += length
        first += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), dtype=np.int64)
        sizes, ranks = length.to_numpy(), rank.to_numpy() - 1
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            since, sequence, offset = tables[int(size)]
            slot = np.searchsorted(since, ranks[own], side="right") - 1
            out[0, own] = sequence[slot] + ranks[own] - since[slot]
            out[1, own] = offset[slot]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = rank_in_class(pieces, ["length"], order, seed, "_rank")
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (a
    check sum of the piece's ids), ``sequence_id`` and ``offset``: what a
    loader needs to cut the sequences from the tokenised documents. Documents
    are tokenised once; their ids never move between machines.
    """
    pieces = tokenised_pieces(docs, rank_file, end_id, sequence_tokens, text, doc_id)
    spans = reliable(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(spans, ["doc_id", "piece", "ids_crc32", "start"], sequence_tokens)
