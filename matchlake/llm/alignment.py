"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes. Where their cuts coincide, a group ends;
within a group, tokens are linked when they share bytes. A byte-level tokenizer
(A) and a piece tokenizer (B) both start anew at a space between two words, so
every word is encoded once for a task and remembered.

Most links join two tokens of the same bytes. Which B token has the bytes of an A
token is known beforehand, so those links are counted in a vector as long as the
vocabulary, and only all other pairs are shuffled to be summed up. Two tokens can be
linked only if one holds the other or an end of one is the beginning of the other,
so the vocabularies bound the number of pairs, whatever the size of the corpus: 32
million for 50,000 and 32,000 tokens, of which texts hold a few hundred thousand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A space between two words: neither tokenizer joins what is before and after it.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level tokenizer cuts texts before it merges bytes.
_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters encoded at once, texts handled at once, and words remembered.
_TOGETHER, _TEXTS, _REMEMBERED = 1 << 15, 128, 250_000
#: Pairs held by a task before they are summed up.
_HELD = 1 << 21


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 for itself, the rest from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and for each A id the B id with the same bytes (or -1)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte_of = _byte_level()
        with open(byte_path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {token["id"] for token in tokenizer["added_tokens"]}
        vocabulary = {bytes(byte_of[c] for c in token): place for token, place in tokenizer["model"]["vocab"].items() if place not in special}
        # ids follow the order of merges, so they serve as ranks
        self.a = Encoding(byte_path, pat_str=_CUTS, mergeable_ranks=vocabulary, special_tokens={})
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, place in vocabulary.items():
            self.a_bytes[place] = token
        pieces = [self.b.id_to_piece(place) for place in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(place) else piece.replace("▁", " ").encode()
                        for place, piece in enumerate(pieces)]
        same = {token: place for place, token in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(place)}
        self.same = np.array([same.get(token, -1) for token in self.a_bytes])
        self.a_lengths, self.b_lengths = (np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))


@dataclass(frozen=True)
class PairCounts:
    """In how many documents each pair is linked: by A id where the bytes are the same, else by sorted pair."""

    same: np.ndarray
    pairs: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def of(self, links: np.ndarray, a: np.ndarray, is_same: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.pairs, links), max(len(self.pairs) - 1, 0))
        return np.where(is_same, self.same[a], self.documents[place] if len(self.pairs) else 0)


class _Words:
    """Words (stretches between single spaces) seen by a task, with their links and sums."""

    def __init__(self, tokenizers: Tokenizers, counts: PairCounts | None):
        self.tokenizers, self.counts = tokenizers, counts
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        #: By word: whether it has tokens, then n_a, n_b, n_groups, n_links, n_best, count_sum.
        self.sums = np.zeros((0, 7), np.int64)
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def of_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """The rows of every text's words."""
        if len(self.rows) > _REMEMBERED:
            self._forget()
        cut = [words if " ".join(words := text.split()) == text else _BETWEEN.split(text) for text in (text or "" for text in texts)]
        new = list(dict.fromkeys(word for words in cut for word in words if word not in self.rows))
        plain, held, length = [], [], 0
        for word in new:
            if word[0].isspace() or word[-1].isspace():
                plain.append([word])
                continue
            held.append(word)
            length += len(word)
            if length > _TOGETHER:
                plain.append(held)
                held, length = [], 0
        learned = [part for words in [*plain, held] if words for part in self._encode(words)]
        if learned:
            self.sums = np.concatenate([self.sums, *(part[0] for part in learned)])
            self.links = np.concatenate([self.links, *(part[1] for part in learned)])
            self.starts = np.concatenate([[0], self.sums[:, 4].cumsum()])
        find = self.rows.__getitem__
        return [np.fromiter(map(find, words), np.int64, len(words)) for words in cut]

    def _encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sums and links of new words, which are encoded as one text."""
        t, text = self.tokenizers, " ".join(words)
        a = np.array(t.a.encode_ordinary(f" {text}"), np.int64)
        b = np.array(t.b.encode(text), np.int64)
        data = f" {text}".encode()
        if any(b"".join(map(of.__getitem__, ids.tolist())) != data for of, ids in ((t.a_bytes, a), (t.b_bytes, b))):
            if len(words) > 1:
                return self._encode(words[:len(words) // 2]) + self._encode(words[len(words) // 2:])
            self.rows[words[0]] = len(self.rows)
            self.groups.append("")
            return [(np.zeros((1, 7), np.int64), np.zeros(0, np.int64))]
        a_ends, b_ends = t.a_lengths[a].cumsum(), t.b_lengths[b].cumsum()
        # between two neighbouring cuts lie bytes of one A and one B token: one link
        ends = np.unique(np.concatenate([a_ends, b_ends]))
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        linked_a, linked_b = a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)]
        links = linked_a * len(t.b_bytes) + linked_b
        bounds = np.cumsum([0, *(len(word.encode()) + 1 for word in words)])
        of_word = lambda cuts: np.searchsorted(cuts, bounds, "right")
        a_cuts, b_cuts, link_cuts, group_cuts = map(of_word, (a_ends, b_ends, ends, common))
        sums = np.stack([np.ones(len(words), np.int64), *(np.diff(cuts) for cuts in (a_cuts, b_cuts, group_cuts, link_cuts)),
                         np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)], axis=1)
        if self.counts is not None:
            documents = self.counts.of(links, linked_a, t.same[linked_a] == linked_b)
            for column, values in ((5, documents == self.counts.best[linked_a]), (6, documents)):
                total = np.concatenate([[0], values.cumsum()])
                sums[:, column] = total[link_cuts[1:]] - total[link_cuts[:-1]]
            self.groups += self._shown(a, b, np.searchsorted(a_ends, common), np.searchsorted(b_ends, common), group_cuts)
        for word in words:
            self.rows[word] = len(self.rows)
        return [(sums, links)]

    @staticmethod
    def _shown(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, cuts: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2``."""
        a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        shown, i, j = [], 0, 0
        for i_last, j_last in zip(a_last.tolist(), b_last.tolist()):
            shown.append(f"{a[i]}|{b[j]}" if i == i_last and j == j_last else
                         f"{','.join(a[i:i_last + 1])}|{','.join(b[j:j_last + 1])}")
            i, j = i_last + 1, j_last + 1
        cuts = cuts.tolist()
        return [";".join(shown[begin:end]) for begin, end in zip(cuts, cuts[1:])]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


def count_pairs(documents: DataFrame, byte_path: str, piece_path: str) -> PairCounts:
    """In how many of the documents (``text``) each pair of tokens is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = Tokenizers(byte_path, piece_path)
        words, n_b = _Words(t, None), len(t.b_bytes)
        same, others, held = np.zeros(len(t.a_bytes), np.int64), [], 0

        def summed(pairs: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"pair": pairs, "documents": documents})

        for block in _blocks(batches):
            for rows in words.of_texts(block.column(0).to_pylist()):
                rows = np.unique(rows)
                if not len(rows) or not words.sums[rows, 0].all():
                    continue
                sizes = words.sums[rows, 4]
                ends = sizes.cumsum()
                links = np.unique(words.links[np.repeat(words.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1])])
                a = links // n_b
                is_same = t.same[a] == links % n_b
                same[a[is_same]] += 1
                others.append(links[~is_same])
                held += len(others[-1])
            if held > _HELD:
                yield summed(*np.unique(np.concatenate(others), return_counts=True))
                others, held = [], 0
        if others:
            yield summed(*np.unique(np.concatenate(others), return_counts=True))
        seen = np.flatnonzero(same)
        yield summed(seen * n_b + t.same[seen], same[seen])

    found = (documents.select("text").where("text is not null").mapInArrow(run, "pair long, documents long")
             .groupBy("pair").agg(F.sum("documents").alias("documents")).toArrow().sort_by("pair"))
    t = Tokenizers(byte_path, piece_path)
    pairs, counts = found["pair"].to_numpy(), found["documents"].to_numpy()
    a, b = pairs // len(t.b_bytes), pairs % len(t.b_bytes)
    is_same = t.same[a] == b
    same, best = np.zeros((2, len(t.a_bytes)), np.int64)
    same[a[is_same]] = counts[is_same]
    np.maximum.at(best, a, counts)
    return PairCounts(same, pairs[~is_same], counts[~is_same], best)


def align(documents: DataFrame, byte_path: str, piece_path: str, *, text: str = "text", keep: list[str]) -> DataFrame:
    """The ``keep`` columns and how the tokens of two tokenizers align in every text.

    ``byte_path`` is a byte-level tokenizer (A), which gets a space before each
    text, as the piece tokenizer at ``piece_path`` (B) adds one. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the groups between common cuts, and ``n_links`` the pairs that share bytes.
    A pair counts the documents that hold it linked: ``n_best`` are the links with their A token's highest
    count, ``count_sum`` adds up the counts of all links. ``groups`` lists ids as ``a1,a2|b1;a3|b2``.
    Texts that are null or empty, or that B can't give back, have no tokens: zeros and an empty string.
    """
    counts = count_pairs(documents.select(F.col(text).alias("text")), byte_path, piece_path)
    shared = documents.sparkSession.sparkContext.broadcast(counts)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(Tokenizers(byte_path, piece_path), shared.value)
        for block in _blocks(batches):
            sums, groups = [np.zeros((0, 6), np.int64)], []
            for rows in words.of_texts(block.column(block.num_columns - 1).to_pylist()):
                known = bool(len(rows)) and bool(words.sums[rows, 0].all())
                sums.append(words.sums[rows, 1:].sum(axis=0, keepdims=True) if known else np.zeros((1, 6), np.int64))
                groups.append(";".join(map(words.groups.__getitem__, rows.tolist())) if known else "")
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], *map(pa.array, np.concatenate(sums).T), pa.array(groups, pa.string())],
                                             [*keep, *names, "groups"])

    rows = documents.select(*keep, F.col(text).alias("text to align"))
    blank = {name: F.lit(None).cast("long") for name in names} | {"groups": F.lit(None).cast("string")}
    return rows.mapInArrow(run, documents.select(*keep).withColumns(blank).schema)
