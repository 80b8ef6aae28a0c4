"""Aligned tokens against whole texts encoded and compared byte by byte, over made-up rows."""

import os
import random
from collections import Counter, defaultdict

import pytest

from matchlake.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = "doc_id long, text string, n_a string, groups int"
RESULTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

pytestmark = pytest.mark.skipif(not all(map(os.path.exists, PATHS)), reason="no tokenizer files")


def aligned_plainly(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_tokenizer, b_tokenizer = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_tokenizer.encode_special_tokens = True
    bytes_of = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    bytes_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in bytes_of.values())}
    documents = []
    for text in texts:
        a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_bytes = [bytes(bytes_of[c] for c in a_tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_tokenizer.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            a = b = a_bytes = b_bytes = []
        spans = [[(sum(map(len, side[:n])), sum(map(len, side[:n + 1]))) for n in range(len(side))] for side in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        inside = lambda side, ids, low, high: ",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high)
        groups = ";".join(f"{inside(spans[0], a, low, high)}|{inside(spans[1], b, low, high)}" for low, high in zip([0, *cuts], cuts))
        documents.append((len(a), len(b), len(cuts), links, groups))
    held, best = Counter(pair for *_, links, _ in documents for pair in set(links)), defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), groups)
            for n_a, n_b, n, links, groups in documents]


def test_alignment_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_REMEMBERED", 30)
    draw = random.Random(6)
    parts = ["The", "unbelievable", "Straßenbahnhaltestelle,", "été", "á", "\n", " ", "  ", "\t", "<|endoftext|>", "<s>", "<0x0A>", "\U0001f600",
             "it's", "12345", "!!!", "　", "日本語", "aaaaaaaaaa", "\x1c", "\x00", "x y", "fi\n\nn"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", "a ▁ b", " leading", "trailing ", "long " * 300, texts[0], texts[0]]
    rows = [(n, text, "clash", 1) for n, text in enumerate(texts)]
    got = alignment.align(spark.createDataFrame(rows, COLUMNS), *PATHS, keep=["doc_id"]).orderBy("doc_id")

    assert [tuple(r[name] for name in RESULTS) for r in got.collect()] == aligned_plainly(texts)


def test_no_rows(spark):
    assert alignment.align(spark.createDataFrame([], COLUMNS), *PATHS, keep=["doc_id"]).collect() == []
