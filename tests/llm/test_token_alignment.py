"""Token alignment against a plain comparison of all token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from podium.llm import token_alignment
from podium.llm.token_alignment import align_tokens, link_code, tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The cat sat on the mat, unbelievably.",
    "  two  spaces \n\n and\ttabs ",
    "Größe für çà Ñandú 東京 🙂 ́x",
    "x<|endoftext|> y </s> <s> <0x41> <unk>",
    "a▁b",
    "ab" * 3000,
    "one two three. " * 900,
    " ",
    "\n",
    "a",
    "\x00 nul",
    None,
    "",
]


def plain_alignment(text: str | None) -> tuple[list[str], list[tuple[int, int]], int, int]:
    """Groups, links and token counts by the ends of all tokens."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    both, pieces = tokenizers(RANKS, PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    if not text:
        return [], [], 0, 0
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    whole = (" " + text).encode()
    if not b"".join(both.a_bytes[i] for i in a) == whole == b"".join(both.b_bytes[i] for i in b):
        return [], [], 0, 0
    groups, links, own, place_b, end_a, end_b = [], [], ([], []), 0, 0, 0
    for token in a:
        own[0].append(token)
        end_a += len(both.a_bytes[token])
        while end_b < end_a and end_b + len(both.b_bytes[b[place_b]]) <= end_a:
            end_b += len(both.b_bytes[b[place_b]])
            own[1].append(b[place_b])
            place_b += 1
        if end_a == end_b:
            groups.append("|".join(",".join(map(str, side)) for side in own))
            links.append((token, own[1][-1]))
            own = ([], [])
    return groups, links, len(a), len(b)


def test_equals_a_plain_comparison(spark):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, links string")
    expected = [(i, *plain_alignment(t)) for i, t in rows]
    counts = Counter(x for _, _, links, _, _ in expected for x in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = []
    for i, groups, links, n_a, n_b in expected:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[x] == most[x[1]] for x in links)
        want.append((i, n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    got = [tuple(r) for r in align_tokens(docs.repartition(3), RANKS, PIECES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[1] > 0 for r in want) > 8 and want[4][1] == 0


def test_forgetting_windows_changes_nothing(monkeypatch):
    both = tokenizers(RANKS, PIECES)
    (tokens,) = both.encode([TEXTS[0] * 3])
    own = token_alignment.Aligner(both)
    whole = own.windows(*tokens)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 2)
    assert own.windows(*tokens) == whole


def test_links_of_one_piece_are_neighbours():
    assert link_code(7, 3) >> 32 == 3 and link_code(7, 3) & 0xFFFFFFFF == 7


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), RANKS, PIECES).count() == 0
