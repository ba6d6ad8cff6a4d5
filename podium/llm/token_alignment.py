"""Which tokens of two tokenizers stand for each other, over a whole corpus.

Both tokenizers encode every text in full; in their token ends the byte
offsets of the text come together again and again. Ends before which both
stop and after which both go on with a token that opens with a space cut a
text into windows of about a word. A window's alignment depends on its token
ids alone, so each different window is aligned once and then looked up.

Two tokens can only be linked if the bytes of one end with those of the
other. That bounds the number of different links by the vocabularies, however
large the corpus is, and lets their counts travel to every task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import reliable
from podium.llm.sequence_packing import encoding

#: How the piece tokenizer writes a space.
SPACE_MARK = "▁"
#: Windows that a worker remembers; then its memory starts anew.
REMEMBERED = 400_000
#: Texts encoded at once.
TEXTS = 64

#: Marks the ids of the second tokenizer where both stand in one key.
SIDE_B = np.uint32(1 << 31)
NO_TOKENS = np.empty(0, np.uint32)

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"

#: What a window adds to its text: groups as text, and their links, one for each (see ``link_code``).
Window = tuple[str, bytes]


class Tokenizers:
    """The byte-level tokenizer ``a`` and the piece tokenizer ``b``.

    ``a`` reads a text with a space before it, which ``b`` adds by itself.
    """

    def __init__(self, rank_file: str, piece_file: str):
        self.a = encoding(rank_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text; none where ``b`` doesn't give the text
        back. ``a`` merges bytes and never changes them."""
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            same = text and b"".join([self.b_bytes[i] for i in ids]) == b" " + text.encode()
            yield (self.a.encode_to_numpy(" " + text, disallowed_special=()), np.array(ids, np.uint32)) if same else (NO_TOKENS, NO_TOKENS)


@cache
def tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    """Loaded once per worker."""
    return Tokenizers(rank_file, piece_file)


def link_code(a: int, b: int) -> int:
    """One number for a pair of ids; numbers of one ``b`` differ in the upper half only."""
    return b << 32 | a


class Aligner:
    """Aligns texts window by window and remembers windows."""

    def __init__(self, both: Tokenizers):
        self.both = both
        self.a_sizes = np.array([len(x) for x in both.a_bytes])
        self.b_sizes = np.array([len(x) for x in both.b_bytes])
        self.a_opens = np.array([x[:1] == b" " for x in both.a_bytes])
        self.b_opens = np.array([x[:1] == b" " for x in both.b_bytes])
        self.known: dict[bytes, Window] = {}

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[Window]:
        """The windows of a text whose tokens are ``a`` and ``b``, in order."""
        if not len(a):
            return []
        ends_a, ends_b = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        before_a, before_b = np.flatnonzero(self.a_opens[a[1:]]), np.flatnonzero(self.b_opens[b[1:]])
        _, at_a, at_b = np.intersect1d(ends_a[before_a], ends_b[before_b], assume_unique=True, return_indices=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # A window is known by the ids of both sides, packed into bytes.
        packed_a, packed_b = a.astype("<u4").tobytes(), (b.astype("<u4") | SIDE_B).tobytes()
        i, j, found = 0, 0, []
        for p, q in zip([*(4 * (before_a[at_a] + 1)).tolist(), len(packed_a)], [*(4 * (before_b[at_b] + 1)).tolist(), len(packed_b)], strict=True):
            key = packed_a[i:p] + packed_b[j:q]
            window = self.known.get(key)
            if window is None:
                window = self.known[key] = self.align(a[i // 4 : p // 4].tolist(), b[j // 4 : q // 4].tolist())
            found.append(window)
            i, j = p, q
        return found

    def align(self, a: list[int], b: list[int]) -> Window:
        """Cut one window wherever tokens of both sides end together."""
        a_bytes, b_bytes = self.both.a_bytes, self.both.b_bytes
        groups, links = [], array("q")
        i = j = q = end_a = end_b = 0
        for p, token in enumerate(a, 1):
            end_a += len(a_bytes[token])
            while end_b < end_a:
                end_b += len(b_bytes[b[q]])
                q += 1
            if end_a == end_b:
                alone = p - i == q - j == 1
                groups.append(f"{token}|{b[j]}" if alone else f"{','.join(map(str, a[i:p]))}|{','.join(map(str, b[j:q]))}")
                links.append(link_code(token, b[q - 1]))
                i, j = p, q
        return ";".join(groups), links.tobytes()


@cache
def aligner(rank_file: str, piece_file: str) -> Aligner:
    """One per worker, so that its tasks share the windows they have met."""
    return Aligner(tokenizers(rank_file, piece_file))


def aligned_texts(docs: DataFrame, rank_file: str, piece_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Numbers of tokens, groups and links of every text, a hash of its groups,
    and its links as little-endian 64-bit numbers (see ``link_code``)."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(rank_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part, rows = batch.slice(at, TEXTS), []
                for a, b in own.both.encode([x or "" for x in part.column("text").to_pylist()]):
                    parts = own.windows(a, b)
                    links = b"".join([window[1] for window in parts])
                    groups = ";".join([window[0] for window in parts])
                    digest = hashlib.sha256(groups.encode()).hexdigest() if len(a) else ""
                    # No token is empty, so a group ends with exactly one link.
                    n = len(links) // 8
                    rows.append((len(a), len(b), n, n, digest, links))
                columns = [part.column("doc_id"), *(pa.array(x) for x in zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in all texts: ``link``, ``count``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["link", "count"])

    return aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """How every text's tokens line up between two tokenizers.

    ``rank_file`` holds the ranks of a byte-level tokenizer (A), which encodes
    a space and the text; ``piece_file`` the model of a piece tokenizer (B),
    which adds that space itself. Special tokens are plain text. Returns
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` (parts
    between offsets where tokens of both end), ``n_links`` (token pairs that
    end together), ``n_best`` (links that are the most frequent in the corpus
    for their B token, ties included), ``count_sum`` (corpus-wide counts of
    the links, summed) and ``groups_sha256`` over the groups' ids.

    Null and empty texts, and texts that a tokenizer changes (B writes spaces
    as U+2581, so a text with that character comes back different), have no
    tokens: zeros and an empty hash. Repeated rows count as often as they
    occur. An empty table gives an empty table.
    """
    aligned = reliable(aligned_texts(docs, rank_file, piece_file, text, doc_id))
    # At most one row per pair of tokens of which one ends with the other; see above.
    counts = link_counts(aligned).orderBy("link").toPandas()
    links, times = counts["link"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    most = counts.groupby(links >> 32)["count"].transform("max").to_numpy(np.int64)

    @F.pandas_udf("n_best long, count_sum long")
    def rate(own: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(own), 2), np.int64)
        for i, codes in enumerate(own):
            at = np.searchsorted(links, np.frombuffer(codes, "<i8"))
            rows[i] = (times[at] == most[at]).sum(), times[at].sum()
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    rated = aligned.withColumn("_rated", rate("links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "_rated.n_best", "_rated.count_sum", "groups_sha256")
