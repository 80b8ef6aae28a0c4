"""Packing documents into training windows next to documents on the same subject.

Documents are dealt over shards by their heaviest words, so that those alike
meet in one. Each shard has an inverted index of its words, weighted by how
many documents of the whole corpus hold them.
Starting from a seed, the index returns the documents not yet used that match
it best by BM25; they follow the seed until its window is full. The document
that crosses the end of a window goes on in the next one, and is its seed. So
only the last window of a shard has room left.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.frequencies import Corpus, count, counts_of_shards, frequent, shard_by_topic, unpacked, weights
from matchlake.llm.words import text_groups, word_hashes

#: Documents of a shard.
SHARD = 2_000
#: Words held by more than this share of a shard have their weights in a full row, which is quicker to add up.
_COMMON = 1 / 16
#: Words of small Latin letters after lower-casing; each stays one word, whatever is next to it.
_LATIN = "^[A-Za-zÀ-ÖØ-öø-įı-ſ]+$"
#: Distinct words that go to the tokenizer at a time.
_ENCODED = 1 << 14
_OTHER, _LETTER, _SIGN, _SPACE = range(4)


class _Encoder:
    """Token ids as little-endian 32-bit bytes.

    The tokenizer never joins text across a space, nor a letter with the sign
    before or after it, except after an apostrophe and in special tokens. So
    texts are cut there, and each distinct piece is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit
        self.tokenizer = Tokenizer.from_file(path)
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the model spells letters with accents.
        self.letters = {code: spelled(chr(code))[0][0] for code in range(0x80, 0x180) if chr(code).isalpha()}
        #: The same model for words that need no other preparation.
        self.of_words = Tokenizer(self.tokenizer.model)
        self.of_words.pre_tokenizer = WhitespaceSplit()
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if self.suffix:
            self.ends_word[[code for token, code in vocabulary.items() if token.endswith(self.suffix)]] = True
        self.kinds = np.full(256, _OTHER, np.uint8)
        self.kinds[:128] = [_LETTER if chr(code).isalpha() else _SIGN for code in range(128)]
        self.kinds[[ord(" "), ord("\n")]] = _SPACE
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds[[code for code in {*special.encode(), ord("'")} if self.kinds[code] == _SIGN]] = _OTHER

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of a group of texts, and where each text's start among them."""
        kinds = self.kinds[data]
        # letters of two bytes from À to ÿ, without the signs × and ÷
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
        kinds[second] = kinds[second - 1] = _LETTER
        solid = kinds != _SPACE
        begins = solid.copy()
        before, after = kinds[:-1], kinds[1:]
        begins[1:] &= (before == _SPACE) | (before + after == _LETTER + _SIGN) & (before != _OTHER) & (after != _OTHER)
        inner = offsets[offsets < len(data)]
        begins[inner] = solid[inner]
        begins = np.flatnonzero(begins)
        # a capital at the start of a word of plain letters makes no difference
        data = data.copy()
        capital = begins[(data[begins] >= ord("A")) & (data[begins] <= ord("Z"))]
        data[capital[np.append(data, 0)[capital + 1] < 0x80]] += 32
        places = np.append(np.cumsum(solid) - solid, solid.sum())[np.append(begins, len(data))].astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(data[solid]))
        return pieces.dictionary_encode(), np.searchsorted(begins, offsets)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces; where each piece's start among them, and how many they are."""
        latin = pc.match_substring_regex(pieces, _LATIN) if self.suffix else pa.array(np.zeros(len(pieces), bool))
        plain = pc.and_(latin, pc.string_is_ascii(pieces))
        kinds = [plain, pc.and_not(latin, plain), pc.invert(latin)]
        others = pieces.filter(kinds[-1]).to_pylist()
        ids, counts = [], []
        for words in map(pieces.filter, kinds[:-1]):
            cuts = pa.array([*range(0, len(words), _ENCODED), len(words)], pa.int32())
            for text in pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist():
                text = text.lower() if text.isascii() else text.lower().translate(self.letters)
                ids.append(np.array(self.of_words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
                counts.append(np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1))
        found = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(found.ids, "<u4"))
        counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(others)))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        places = np.empty((2, len(pieces)), np.int64)
        places[:, np.concatenate([np.flatnonzero(kind) for kind in kinds])] = np.cumsum(counts) - counts, counts
        return ids, places

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        groups = [self._pieces(data, offsets) for _, data, offsets in text_groups(pa.array(texts) if isinstance(texts, list) else texts)]
        if not groups:
            return []
        pieces = pa.chunked_array([group.dictionary for group, _ in groups]).combine_chunks().dictionary_encode()
        ids, places = self._encode_pieces(pieces.dictionary)
        of_groups, first, out = pieces.indices.to_numpy(), 0, []
        for group, texts_start in groups:
            starts, sizes = places[:, of_groups[first:first + len(group.dictionary)][group.indices.to_numpy()]]
            first += len(group.dictionary)
            ends = np.append(0, np.cumsum(sizes))
            found = ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
            cuts = (4 * ends[texts_start]).tolist()
            out += map(found.__getitem__, map(slice, cuts, cuts[1:]))
        return out


class _Index:
    """Inverted index of a shard: for each word found in several documents, who holds it and its BM25 weight.

    Without a ``corpus``, the shard is all there is.
    """

    def __init__(self, texts: pa.Array, corpus: Corpus | None = None):
        hashes, lengths = [], []
        for _, data, offsets in text_groups(texts):
            words, starts = word_hashes(data, offsets)
            hashes.append(words)
            lengths.append(np.diff(starts))
        lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        document = np.repeat(np.arange(len(lengths)), lengths)
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.lexsort((document, words))
        words, document = words[order], document[order]
        first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (document[1:] != document[:-1])])[:len(words)])
        times = np.diff(np.append(first, len(words)))
        words, self.document = words[first], document[first]
        begins = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])[:len(words)])
        holders = np.diff(np.append(begins, len(words)))
        word = np.repeat(np.arange(len(begins)), holders)
        if corpus is None:
            corpus, everywhere = Corpus(len(lengths), lengths.mean() if len(lengths) else 0, words[:0]), holders
        else:  # words of one document here have no count, and match nothing
            everywhere = np.maximum(corpus.holders(words[begins]), holders)
        self.weight = weights(corpus.documents, everywhere[word], times, lengths[self.document] / max(corpus.mean_length, 1))
        self.begins = np.append(begins, len(words))
        self.size = len(lengths)
        common = holders > max(1, _COMMON * self.size)
        row = np.cumsum(common) - 1
        self.rows = np.zeros((int(common.sum()), self.size))
        of_common = common[word]
        self.rows[row[word[of_common]], self.document[of_common]] = self.weight[of_common]
        # the words that a document is searched by: all that others hold as well
        self.common, self.common_of = self._by_document(of_common, row[word])
        self.rare, self.rare_of = self._by_document((holders[word] > 1) & ~of_common, word)

    def _by_document(self, which: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen values in order of their documents, and where each document's start."""
        which = np.flatnonzero(which)
        which = which[np.argsort(self.document[which], kind="stable")]
        return values[which], np.searchsorted(self.document[which], np.arange(self.size + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well each document matches the seed, over all words of the seed."""
        rare = self.rare[self.rare_of[seed]:self.rare_of[seed + 1]]
        begins, counts = self.begins[rare], self.begins[rare + 1] - self.begins[rare]
        hits = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        scores = np.bincount(self.document[hits], self.weight[hits], self.size)
        return scores + self.rows[self.common[self.common_of[seed]:self.common_of[seed + 1]]].sum(axis=0)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a word with the seed, best match first."""
        scores = self.scores(seed) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_order(index: _Index, lengths: np.ndarray, window: int) -> list[int]:
    """The order in which the documents of a shard follow each other."""
    unused = np.ones(len(lengths), bool)
    order: list[int] = []
    filled, following = 0, 0
    seed = None
    while len(order) < len(lengths):
        near: Iterable[int] = index.neighbours(seed, unused) if seed is not None else ()
        start = len(order)
        for place in near:
            order.append(int(place))
            unused[place] = False
            filled += lengths[place]
            if filled >= window:
                break
        if len(order) == start or filled < window:  # nothing alike is left: go on with the next document
            while following < len(lengths) and not unused[following]:
                following += 1
            if following < len(lengths):
                order.append(following)
                unused[following] = False
                filled += lengths[following]
        filled %= window
        seed = order[-1]
    return order


def pack(documents: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", window: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces that fill windows of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (its token ids, little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.count()
    shards = math.ceil(total / SHARD)
    encoders: list[_Encoder] = []  # each task has a list of its own, which goes with it

    def run(group: tuple[pa.Scalar, ...], shard: pa.Table, corpus: Corpus | None = None) -> pa.Table:
        if not encoders:
            encoders.append(_Encoder(tokenizer))
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = shard["text"].combine_chunks()
        end = np.array([end_id], "<u4").tobytes()
        ids = [each + end for each in encoders[0].encode(texts)]
        lengths = np.array([len(each) // 4 for each in ids])
        order = np.array(pack_order(_Index(texts, corpus), lengths, window))
        begin = np.concatenate([[0], np.cumsum(lengths[order])])
        pieces = []
        for document, at, until in zip(order, begin, begin[1:]):
            start = at
            while start < until:
                stop = min(until, (start // window + 1) * window)
                pieces.append((document, start - at, stop - start, start // window, start % window))
                start = stop
        document, start, length, sequence, offset = np.array(pieces).T
        return pa.table({
            "doc_id": shard["doc_id"].take(pa.array(document)), "start": start, "length": length,
            "ids": pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)], pa.binary()),
            "doc_tokens": lengths[document], "sequence_id": (group[0].as_py() << 32) + sequence, "offset": offset})

    schema = rows.select("doc_id").schema.simpleString()[len("struct<"):-1].replace(":", " ")
    schema += ", start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    if shards <= 1:
        return rows.withColumn("shard", F.lit(0).cast("long")).groupBy("shard").applyInArrow(lambda group, shard: run(group, shard), schema)

    counts = count(rows.select("text")).checkpoint()
    mean_length = (counts.agg(F.sum("length")).first()[0] or 0) / total
    # a shard is about a topic if a good part of it can hold the topic's word; the second bound keeps the list short
    known = Corpus(total, mean_length, frequent(counts, max(SHARD // 4, total >> 17)))
    # equal keys and texts go to different shards: the row's place in its partition is part of the hash
    rows = shard_by_topic(rows, known, shards, F.xxhash64("doc_id", F.monotonically_increasing_id()))

    def run_with_counts(group: tuple[pa.Scalar, ...], shard: pa.Table, others: pa.Table) -> pa.Table:
        found = np.concatenate([known.counts, unpacked(others["counts"])])
        return run(group, shard, known._replace(counts=found[np.argsort(found["word"])]))

    others = counts_of_shards(rows, counts, known.counts)
    return rows.groupBy("shard").cogroup(others.groupBy("shard")).applyInArrow(run_with_counts, schema)
