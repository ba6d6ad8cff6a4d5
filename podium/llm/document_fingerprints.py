"""Document fingerprints: hash trees over sections and paragraphs.

A text is cut into sections, these into paragraphs and these into short runs
of words. Each node is the hash of what lies below it, so equal roots mean
equal texts, and where roots differ, only branches with different hashes need
a look to find the edits. Cuts depend on the text around them, not on its
position, so everything after an insertion falls into place again.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run ends after a word with one of these last characters, if it has RUN_WORDS words or more.
RUN_ENDS = frozenset("adehnrt.,")
RUN_WORDS = 3
#: Every word of a shorter paragraph is a run of its own.
SHORT_WORDS = 8
#: A section ends after a paragraph whose hash is divisible by this.
SECTION_PARAGRAPHS = 4
#: Hexadecimal digits of a node below the root.
DIGITS = 8


def _node(parts: list[str]) -> str:
    return xxhash.xxh64_hexdigest("".join(parts))


def _runs(paragraph: str) -> list[str]:
    words = paragraph.split(" ")
    if len(words) < SHORT_WORDS:
        return words if paragraph else []
    runs, start = [], 0
    for at in [i for i, w in enumerate(words, 1) if w[-1:] in RUN_ENDS]:
        if at - start >= RUN_WORDS:
            runs.append(" ".join(words[start:at]))
            start = at
    if start < len(words):
        runs.append(" ".join(words[start:]))
    return runs


def fingerprint(text: str | None) -> str:
    """The tree as one string: root, then sections, paragraphs and runs.

    ``root;section,paragraph:runs,paragraph:runs;section...``. Null counts as
    the empty text.
    """
    sections: list[tuple[str, list[str]]] = []
    nodes: list[str] = []
    shown: list[str] = []
    paragraphs = (text or "").encode("utf-8", "replace").decode("utf-8").split("\n")
    for i, paragraph in enumerate(paragraphs, 1):
        leaves = [xxhash.xxh64_hexdigest(run) for run in _runs(paragraph)]
        node = _node(leaves)
        nodes.append(node)
        shown.append(f"{node[:DIGITS]}:{''.join(x[:DIGITS] for x in leaves)}")
        if int(node[-4:], 16) % SECTION_PARAGRAPHS == 0 or i == len(paragraphs):
            sections.append((_node(nodes), shown))
            nodes, shown = [], []
    root = xxhash.xxh3_128_hexdigest("".join(node for node, _ in sections))
    return ";".join([root, *(",".join([node[:DIGITS], *shown]) for node, shown in sections)])


def _unmatched(a: list[str], b: list[str], name: str) -> tuple[list[int], list[int], list[str]]:
    """Places of the branches that the other side lacks, and the branches both have."""
    names = [[x.split(name, 1)[0] for x in side] for side in (a, b)]
    common = Counter(names[0]) & Counter(names[1])
    places: list[list[int]] = []
    shared: list[str] = []
    for k, side in enumerate((a, b)):
        left, own = Counter(common), []
        for i, n in enumerate(names[k]):
            if left[n]:
                left[n] -= 1
                if not k:
                    shared.append(side[i])
            else:
                own.append(i)
        places.append(own)
    return places[0], places[1], shared


def _leaves(paragraph: str) -> list[str]:
    runs = paragraph.split(":", 1)[1]
    return [runs[i : i + DIGITS] for i in range(0, len(runs), DIGITS)]


def compare(a: str, b: str) -> tuple[float, list[int], list[int]]:
    """How alike two fingerprints are, and the paragraphs that differ.

    Likeness is the share of runs that both texts have, from 0 to 1. The
    lists hold the places, from 0, of paragraphs in one text that the other
    lacks. Branches with equal hashes are not looked into.
    """
    (root, *sections), (root2, *sections2) = a.split(";"), b.split(";")
    if root == root2:
        return 1.0, [], []
    own, own2, shared = _unmatched(sections, sections2, ",")
    both = sum(len(_leaves(p)) for s in shared for p in s.split(",")[1:])

    def open_(sections: list[str], places: list[int]) -> tuple[list[int], list[str], int]:
        at, numbers, paragraphs, runs, wanted = 0, [], [], 0, set(places)
        for i, section in enumerate(sections):
            inside = section.split(",")[1:]
            if i in wanted:
                numbers += range(at, at + len(inside))
                paragraphs += inside
                runs += sum((len(p) - DIGITS - 1) // DIGITS for p in inside)
            at += len(inside)
        return numbers, paragraphs, runs

    numbers, paragraphs, runs = open_(sections, own)
    numbers2, paragraphs2, runs2 = open_(sections2, own2)
    differ, differ2, same = _unmatched(paragraphs, paragraphs2, ":")
    total = 2 * both + runs + runs2
    both += sum(len(_leaves(p)) for p in same)
    leaves, leaves2 = (Counter(x for i in d for x in _leaves(p[i])) for d, p in ((differ, paragraphs), (differ2, paragraphs2)))
    both += (leaves & leaves2).total()
    # Different texts without words have no runs to share.
    return 2 * both / total if total else 0.0, [numbers[i] for i in differ], [numbers2[i] for i in differ2]


def fingerprint_column(text: Column) -> Column:
    """``fingerprint`` of a text column; never null."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x) for x in texts], dtype=object)

    return fingerprints(text)


def likeness_column(a: Column, b: Column) -> Column:
    """The likeness of two fingerprint columns."""

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([compare(x, y)[0] for x, y in zip(a, b, strict=True)], dtype="float64")

    return likeness(a, b)


def versions_column(*texts: Column) -> Column:
    """Fingerprints of several versions of a text and their likeness to the first.

    A list with one ``fingerprint`` and ``likeness`` per version. Texts that
    return in the next row, as in a chain of versions, are hashed once. Rows
    are read one at a time, so a batch of long texts is held only once.
    """
    number = len(texts)
    entry = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])

    @F.arrow_udf("array<struct<fingerprint: string, likeness: double>>")
    def versions(rows: pa.Array) -> pa.Array:
        hashed = lru_cache(maxsize=number)(fingerprint)

        def row(versions: list[str | None]) -> list[tuple[str, float]]:
            prints = [hashed(x) for x in versions]
            return [(x, compare(prints[0], x)[0]) for x in prints]

        return pa.array((row(x.as_py()) for x in rows), type=pa.list_(entry))

    return versions(F.array(*texts))


def edits_column(a: Column, b: Column) -> Column:
    """The paragraphs that differ between two fingerprint columns: ``removed``
    holds places in the first text, ``added`` places in the second."""

    @F.pandas_udf("removed array<int>, added array<int>")
    def edits(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare(x, y)[1:] for x, y in zip(a, b, strict=True)], columns=["removed", "added"])

    return edits(a, b)
