"""Packing: exact token ids, gapless sequences, few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm.sequence_packing import pack_documents, plan_sequences, token_ids

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [
    None,
    "",
    " ",
    "a  b \n\n c\t",
    "It's 12,345 o'clock... now!!",
    "Größe für çà Ñandú 東京 🙂",
    "x<|endoftext|> y <|endoftext|>",
    "ab" * 3000,
    "one two three. " * 900,
]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_published_tokenizer(text):
    expected = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode(text or "", add_special_tokens=False)
    assert np.frombuffer(token_ids(text, RANKS), "<u4").tolist() == expected.ids


def test_every_document_is_packed_whole(spark):
    docs = spark.createDataFrame(
        [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(0, None, "extra"), (None, "no id", "x")],
        "doc_id long, text string, sequence_id string",
    )
    rows = [r.asDict() for r in pack_documents(docs, RANKS, 2, 256).collect()]
    for i, text in enumerate(TEXTS[1:], 1):
        ids = token_ids(text, RANKS) + b"\x02\x00\x00\x00"
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert sum(r["length"] for r in own) == len(ids) // 4
        assert all(r["length"] == 256 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])])
    assert sum(r["doc_id"] == 0 for r in rows) == 2
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, RANKS, 2).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_once_and_few_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(64, int(rng.expovariate(1 / 15)) + 1) for _ in range(3000))
    plan = plan_sequences(counts, 64)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts
    least = -(-sum(k * n for k, n in counts.items()) // 64)
    assert sum(times for _, times in plan) <= least * 1.01 + 1


def test_exact_complements_fill_gaps():
    assert sum(t for _, t in plan_sequences({60: 2, 4: 1, 1: 1, 3: 1}, 64)) == 2
    assert sum(t for _, t in plan_sequences({50: 1, 7: 1, 4: 1, 3: 1}, 64)) == 1
    # Two equal complements need two pieces.
    assert sum(t for _, t in plan_sequences({40: 1, 12: 1}, 64)) == 1
    assert plan_sequences({}) == []
