"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d`` of their 8 bytes, so they share at least ``8 - d`` bytes in place. The
index is therefore kept by byte position. Lists of single bytes would hold
1/256 of all fingerprints each, and tallying the pairs in them takes
quadratic work; the lists here are kept per combination of ``8 - d``
positions instead. Exactly the pairs whose tally reaches the guaranteed
minimum meet in such a list, and their bit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import connected_components, reliable

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number.

    A-Z are lower-cased, words end at ASCII white space, and every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one
    shingle. A bit is 1 if it is set in more than half of the shingles'
    hashes. A text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # a bounded table of bits for very long texts
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle_words) for x in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    # Counted on unsigned numbers: of a negative one, numpy counts the bits of its absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that connect what pairs within ``max_bits`` connect.

    A breadth-first walk: each fingerprint is compared with those not yet
    reached, so a dense group costs one comparison per member and yields one
    link per member, not one per pair.
    """
    open_ = np.arange(len(prints))
    while len(open_):
        queue, open_ = [int(open_[0])], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            near = _near(prints[open_], prints[at], max_bits)
            if near.any():
                found = open_[near].tolist()
                open_ = open_[~near]
                queue += found
                yield from ((at, x) for x in found)


def _lists(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the index lists of a partition that is sorted by list."""

    def links(part: np.ndarray) -> pa.RecordBatch:
        lists, prints, nodes = part
        cut = np.flatnonzero((lists[1:] != lists[:-1])) + 1
        starts, ends = np.concatenate(([0], cut)), np.concatenate((cut, [len(lists)]))
        a, b = [], []
        two = starts[ends - starts == 2]
        two = two[_near(prints[two], prints[two + 1], max_bits)]
        a.append(nodes[two])
        b.append(nodes[two + 1])
        for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
            if found := list(_linked(prints[s:e], max_bits)):
                x, y = np.array(found).T
                a.append(nodes[s + x])
                b.append(nodes[s + y])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])), axis=1)
        last = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
        if last:
            yield links(rows[:, :last])
        rest = rows[:, last:]
    if rest.shape[1]:
        yield links(rest)


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints are near.

    ``nodes`` has one row per distinct fingerprint: ``print``, ``node``. The
    links connect the same nodes as all pairs within ``max_bits`` would. A
    list holds distinct fingerprints that agree in ``8 - max_bits`` bytes;
    however many copies a text has, at most 41,449 fingerprints lie within 4
    bits of its own in one list.
    """
    masks = [sum(0xFF << 8 * i for i in places) for places in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # A list's name mixes the shared bytes with the combination they stand in. Should two
    # lists ever share a name, verification still decides on their pairs.
    names = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    index = nodes.where("node is not null").select(F.explode(names).alias("list"), "print", "node")
    dealt = index.repartition("list").sortWithinPartitions("list")
    return dealt.mapInArrow(lambda batches: _lists(batches, max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Every document with its fingerprint and group.

    Returns ``doc_id``, ``print`` (the fingerprint as a signed long) and
    ``component_id``: the smallest id that the document reaches over links of
    at most ``max_bits`` (0 to 7) differing bits, itself included.

    Null and empty texts, and those of white space only, have fingerprint 0
    and link like others. Repeated rows come back as often as they went in.
    A null id stays null, but its row still belongs to the group of its
    fingerprint. An empty table gives an empty table.
    """
    prints = reliable(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), simhash_column(F.col(text), shingle_words).alias("print"))
    )
    ids = reliable(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    # Fingerprints are the nodes, since different texts may share an id.
    nodes = ids.where("least is not null").select("print", F.col("print").alias("node"))
    roots = reliable(connected_components(fingerprint_links(nodes, max_bits)).withColumnRenamed("node", "print"))
    least = roots.join(ids, "print").groupBy("root").agg(F.min("least").alias("component_id"))
    linked = roots.join(least, "root").select("print", "component_id")
    groups = ids.join(linked, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options: int) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Repeated rows count as copies, too: of rows equal in id and text one
    stays. Where different texts share an id, each is judged by its own group.
    Rows with a null id can't be told apart by id, so each different text
    among them stays.
    """
    groups = near_duplicates(docs, text=text, doc_id=doc_id, **options)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy"), F.col("print").alias("_copied")).distinct()
    prints = docs.withColumn("_print", simhash_column(F.col(text), options.get("shingle_words", SHINGLE_WORDS)))
    kept = prints.join(copies, (F.col(doc_id) == F.col("_copy")) & (F.col("_print") == F.col("_copied")), "left_anti")
    return kept.drop("_print").dropDuplicates([doc_id, text])
