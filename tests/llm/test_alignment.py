"""Aligned tokenizers against all pairs of tokens, taken from the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment
from tests.llm.test_operators import TEXTS

MORE = ["<|endoftext|> and <s> </s> are plain", "▁marked▁", "\x00 zero", "Straße, 北京 🚲🚲 naïve", "it's   12345  o'clock\r\n\n", "  ", "a b",
        "x" * 30000, "<0x41>"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(text: str, paths: list[str]) -> list[list[tuple[int, int, int]]]:
    """(id, start, end) of both tokenizers' tokens, by the bytes that each id stands for."""
    whole = Tokenizer.from_file(paths[0])
    whole.encode_special_tokens = True
    letters = {}
    for b in range(256):
        own = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        letters[chr(b if own else 256 + len([x for x in letters.values() if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]))] = b
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a = [(i, bytes(letters[c] for c in whole.id_to_token(i))) for i in whole.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [[], []]
    out = []
    for side in (a, b):
        at = 0
        out.append([(i, at, at := at + len(t)) for i, t in side])
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_alignment(spark, paths, frequent):
    """Also where few pairs count as frequent, so that links of rare ones are joined apart."""
    texts = [*TEXTS, *MORE, MORE[0]]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "one two three", None, "y"), (3, texts[3], "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, links string")
    want, links = [], []
    for doc_id, text, *_ in rows:
        a, b = spans(text or "", paths)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if s >= lo and e <= hi) for side in (a, b))
                           for lo, hi in zip([0, *ends], ends, strict=False))] if len(a) < 9000 else None
        pairs = Counter()
        k = 0
        for i, s, e in a:
            while b[k][2] <= s:
                k += 1
            for j, t, f in b[k:]:
                if t >= e:
                    break
                pairs[i, j] += 1
        links.append(pairs)
        want.append((doc_id, len(a), len(b), len(ends), sum(pairs.values()),
                     hashlib.sha256(groups[0].encode()).hexdigest() if a else ""))
    counts = sum(links, Counter())
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    full = Counter((*w[:5], sum(n for p, n in own.items() if counts[p] == best[p[1]]), sum(n * counts[p] for p, n in own.items()), w[5])
                   for w, own in zip(want, links, strict=True))
    got, pairs = alignment.tokenizer_links(docs, *paths, frequent)
    assert Counter(map(tuple, got.collect())) == full
    assert {(r["a"], r["b"]): r["count"] for r in pairs.collect()} == counts


def test_no_documents(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.tokenizer_links(docs, *paths)[0].count() == 0
    nulls = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert Counter(map(tuple, alignment.tokenizer_links(nulls, *paths)[0].collect())) == Counter(
        [(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")])
