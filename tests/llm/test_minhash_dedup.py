"""Groups by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from podium.llm import minhash_dedup
from podium.llm.minhash_dedup import band_names, near_duplicates, shingle_set, signature

SCHEMA = "doc_id long, text string, key string, node string"


def plain_set(text: str | None) -> frozenset[tuple[str, ...]]:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain_groups(texts: list[str | None]) -> list[int]:
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))
    links = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    return root


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Texts with chains of edits, so that similarities lie on both sides of the limit."""
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    texts: list[str | None] = [None, "", " \t\n", "One two", "one TWO", "two one", "a b c d", "a b c d e", "long text " * 20_000]
    for size in (5, 8, 20, 60, 150):
        for _ in range(8):
            words = [word() for _ in range(size)]
            for _ in range(8):
                texts.append(" ".join(words))
                for _ in range(rng.randint(0, max(1, size // 40))):
                    words[rng.randrange(size)] = word()
                if rng.random() < 0.3:
                    words = words + [word()]
    return texts + texts[10:20]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts(random.Random(8))
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame([(i, texts[i], "x", "x") for i in order], SCHEMA)
    out = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    expected = plain_groups(texts)
    assert [out[i]["component_id"] for i in range(len(texts))] == expected
    assert [out[i]["n_shingles"] for i in range(len(texts))] == [len(plain_set(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out.values())


@pytest.mark.parametrize("cell", [512, 16])
def test_a_poor_centre_hides_no_link(spark, monkeypatch, cell):
    monkeypatch.setattr(minhash_dedup, "CELL", cell)
    # Many versions, each unlike most others, linked only through their neighbours.
    rng = random.Random(5)
    words, texts = [f"w{i}" for i in range(120)], []
    for step in range(60):
        texts.append(" ".join(words))
        words[rng.randrange(120)] = f"new{step}"
    rng.shuffle(texts)
    out = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [r["component_id"] for r in sorted(out)] == plain_groups(texts)


def test_shared_ids_null_ids_and_repeated_rows(spark):
    a, b = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(3, a), (5, a), (5, b), (7, b), (None, a), (7, b)]
    out = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)).collect()
    found = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in out), key=str)
    assert found == sorted([(3, 3, True), (5, 3, False), (5, 5, True), (7, 5, False), (None, None, True), (7, 5, False)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    for size in (5, 40, 1000):
        share = []
        for _ in range(300):
            pool = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            part = np.sort(rng.choice(pool, size * 4 // 5, replace=False))
            share.append((signature(pool) == signature(part)).mean())
        assert abs(np.mean(share) - 0.8) < 0.02


def test_bands_of_equal_bins_differ_by_place():
    names = band_names(signature(shingle_set("one")))
    assert len(set(names.tolist())) == len(names) == 32
