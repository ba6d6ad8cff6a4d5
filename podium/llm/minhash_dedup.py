"""Near-duplicate documents by the similarity of their sets of shingles.

Each set gets a signature by one permutation: a single hash per shingle deals
the set into bins, and the smallest hash of each bin is kept. Empty bins
borrow from a filled one, chosen at random per bin, so that two signatures
agree in a bin with the probability of their sets' similarity. Four bins
make a band; documents with an equal band meet in a bucket.

A bucket isn't paired up: its members are compared with one centre, a star.
Where groups stay apart afterwards but look alike by their signatures, their
members are compared as well, so no link hides behind a poor centre.
Every link is confirmed on the full sets. Equal sets count as one node, so
thousands of copies cost as much as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import connected_components, reliable, sorted_groups

SHINGLE_WORDS = 4
#: Sets are linked if their intersection holds this many percent of their union.
MIN_PERCENT = 80
BIN_BITS = 7
BINS = 1 << BIN_BITS
BAND_BINS = 4
#: Signatures of sets at 80 % agree in 102 bins on average, with a deviation of 4.5.
MIN_AGREEING = 80
#: Members of a group that one task compares with each other.
CELL = 512

_draw = np.random.default_rng(2017)
#: For every bin, the order in which it asks others if it is empty.
LENDERS = np.argsort(_draw.random((BINS, BINS)), axis=1)
#: Odd factors that keep the places of words and bins apart.
FACTORS = _draw.integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNED = "doc_id long, n_shingles long, key binary, sketch binary, bands array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(shingle_words, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += _mixed(hashes[i : len(hashes) - width + 1 + i] * FACTORS[i % 64] + np.uint64(i))
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin of a set that isn't empty."""
    bins = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
    first = np.searchsorted(hashes, bins)
    filled = first < np.append(first[1:], len(hashes))
    lender = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = LENDERS[empty]
        lender[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    return hashes[first[lender]]


def band_names(values: np.ndarray) -> np.ndarray:
    """One number per band of a signature, different for each place."""
    bands = values.reshape(-1, BAND_BINS)
    total = np.arange(len(bands), dtype=np.uint64)
    for i in range(BAND_BINS):
        total = _mixed(total * FACTORS[i] + bands[:, i])
    return total.view(np.int64)


def _key(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document the size of its set, the set's ``key`` (equal for equal
    sets, null for none), one byte per bin (``sketch``) and its bands."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, bands = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), shingle_words)
                values = signature(hashes) if len(hashes) else None
                sizes.append(len(hashes))
                keys.append(_key(hashes))
                sketches.append(None if values is None else values.astype(np.uint8).tobytes())
                bands.append(None if values is None else band_names(values))
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "key", "sketch", "bands"])

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInArrow(sign, SIGNED)


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=-1) >= MIN_AGREEING


def look_alike(a: bytes, b: bytes) -> bool:
    """Whether two sketches agree often enough for similar sets."""
    return bool(_agreeing(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)))


def similar(a: bytes, b: bytes, min_percent: int = MIN_PERCENT) -> bool:
    """Whether two full sets, as sorted hashes, share enough of their union."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= min_percent * (len(x) + len(y) - shared)


def _pairs_where(test: Callable[[bytes, bytes], bool], pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """The ``pairs`` of nodes ``a``, ``b`` whose values in ``column`` pass ``test``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    one, other = (nodes.select(F.col("node").alias(n), F.col(column).alias(f"of_{n}")) for n in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(keep, "a long, b long")


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``hashes``, the whole set, for each of ``nodes``."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_set(x.as_py(), shingle_words) for x in batch.column("text")]
            # An id may stand on several texts; the key tells which one is meant.
            meant = pa.array([_key(h) == k.as_py() for h, k in zip(hashes, batch.column("key"), strict=True)], pa.bool_())
            columns = [batch.column("node"), pa.array([h.tobytes() for h in hashes], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "hashes"]).filter(meant)

    wanted = docs.join(nodes.select("node", "key", F.col("least").alias("doc_id")), "doc_id").select("node", "key", "text")
    return wanted.mapInArrow(sets, "node long, hashes binary").dropDuplicates(["node"])


def _cells(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of every ``group`` into cells so that each two of them meet in one.

    A group of up to ``CELL`` rows is one cell. A larger one is cut into
    parts, and each two parts share a cell, so no task holds a whole group.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts")
    parted = rows.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    cell = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    columns = [c for c in ("node", "root", "sketch", "hashes") if c in rows.columns]
    return parted.select(cell, *columns).repartition("cell").sortWithinPartitions("cell")


def _bridges(cells: DataFrame, min_percent: int | None) -> DataFrame:
    """Links ``a``, ``b`` between the roots of nodes that meet in a cell and
    look alike or, given ``min_percent``, have similar sets.

    Roots that are linked count as one from then on, so a cell yields fewer
    links than it has roots.
    """

    def bridges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "cell"):
            label = rows.column("root").to_numpy()
            root, found = label.copy(), []
            sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            sets = rows.column("hashes") if min_percent else None
            for i in range(len(root) - 1):
                later = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
                for j in later[_agreeing(sketch[later], sketch[i])].tolist():
                    if root[j] != root[i] and (sets is None or similar(sets[i].as_py(), sets[j].as_py(), min_percent)):
                        found.append((label[i], label[j]))
                        root[root == root[j]] = root[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["a", "b"])

    return cells.mapInArrow(bridges, "a long, b long").distinct()


def with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of the node in ``column``; a node without links is its own."""
    found = rows.join(roots.withColumnRenamed("node", column), column, "left")
    return found.withColumn("root", F.coalesce("root", column))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Every document with its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id it reaches over links, itself included) and ``kept``:
    true for the document that stands for its group. Signatures are made for
    a ``min_percent`` of 80 or more; two sets at exactly 80 % miss each other
    in all bands once in 20 million times.

    Null and empty texts, and those of white space only, are linked with
    nothing. Repeated rows come back as often as they went in. Texts that
    share an id are compared apart. Rows with a null id keep a null
    ``component_id`` and are all kept, as nothing can refer to them. An empty
    table gives an empty table.
    """
    signed = reliable(signatures(docs, shingle_words, text, doc_id))
    known = signed.where("key is not null and doc_id is not null")
    same = [F.first(c).alias(c) for c in ("n_shingles", "sketch", "bands")]
    distinct = known.groupBy("key").agg(F.min("doc_id").alias("least"), *same)
    nodes = reliable(distinct.withColumn("node", F.monotonically_increasing_id()))

    members = nodes.select("node", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = reliable(members.join(centres.drop("size"), "band"))

    stars = shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    stars = _pairs_where(look_alike, stars, nodes, "sketch")

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = reliable(_full_sets(slim, nodes.join(shared.select("node").distinct(), "node"), shingle_words))
    confirmed = partial(similar, min_percent=min_percent)
    links = reliable(_pairs_where(confirmed, stars, sets, "hashes"))

    placed = reliable(with_roots(nodes.select("node", "key", "least", "sketch"), "node", connected_components(links)))

    # Buckets whose members have stayed apart: which groups may belong together?
    there = shared.select("node", "band").join(placed.select("node", "root", "sketch"), "node")
    split = there.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    maybe = connected_components(_bridges(_cells(there.join(split.select("band"), "band"), "band"), None))
    around = placed.join(maybe.select(F.col("node").alias("root"), F.col("root").alias("around")), "root")
    bridges = _bridges(_cells(around.select("around", "node", "root", "sketch").join(sets, "node"), "around"), min_percent)

    placed = with_roots(placed.select("key", "least", F.col("root").alias("first")), "first", connected_components(bridges))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    by_key = placed.join(groups, "root").select("key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    grouped = signed.select("doc_id", "n_shingles", "key").join(by_key, "key", "left").select("doc_id", "n_shingles", component)
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
