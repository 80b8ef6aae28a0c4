"""In how many documents of a corpus each word occurs, and which documents to keep together by that.

Counts are kept as packed pairs of a word's hash and its number of documents,
dealt over buckets by the hash. Words of a single document are left out: no
other document can match by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import text_groups, word_hashes

#: Words of the corpus are dealt over this many buckets.
BUCKETS = 256
#: Counts that a task holds before it passes them on.
_HELD = 1 << 21
_COUNT = np.dtype([("word", "<u8"), ("holders", "<i8")])
#: BM25's usual saturation and length parameters.
_K1, _B = 1.2, 0.75


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents; ``counts`` are sorted by word."""

    documents: int
    mean_length: float
    counts: np.ndarray

    def holders(self, words: np.ndarray) -> np.ndarray:
        """In how many documents each word occurs; 0 for words without a count."""
        if not len(self.counts):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.counts["word"], words), len(self.counts) - 1)
        return np.where(self.counts["word"][at] == words, self.counts["holders"][at], 0)


def weights(documents: int, holders: np.ndarray, times: np.ndarray, relative_length: np.ndarray) -> np.ndarray:
    """BM25 weights of words that occur so many ``times`` in a document."""
    rare = np.log1p((documents - holders + 0.5) / (holders + 0.5))
    return rare * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * relative_length))


def runs(*sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = [values[1:] != values[:-1] for values in sorted_values]
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)])[:len(sorted_values[0])])


def unpacked(parts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed counts as one array, sorted by word."""
    counts = np.frombuffer(b"".join(parts.to_pylist()), _COUNT)
    return counts[np.argsort(counts["word"], kind="stable")]


def _merged(counts: np.ndarray) -> np.ndarray:
    counts = counts[np.argsort(counts["word"], kind="stable")]
    first = runs(counts["word"])
    out = counts[first]
    if len(first):
        out["holders"] = np.add.reduceat(counts["holders"], first)
    return out


def _dealt(counts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Buckets that have counts, and each one's packed counts."""
    bucket = (counts["word"] % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    counts, held = counts[order], np.flatnonzero(np.diff(starts))
    return held, [counts[starts[b]:starts[b + 1]].tobytes() for b in held]


def count(texts: DataFrame) -> DataFrame:
    """Packed counts of the words of the only column, by ``bucket``; ``length`` adds up to all words."""

    def rows(parts: list[np.ndarray], length: int) -> pa.RecordBatch:
        held, packed = _dealt(_merged(np.concatenate(parts)))
        lengths = np.zeros(len(held), np.int64)
        lengths[:1] = length
        return pa.RecordBatch.from_pydict({"bucket": held, "counts": packed, "length": lengths})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, length = [], 0
        for batch in batches:
            for _, data, offsets in text_groups(batch.column(0)):
                words, starts = word_hashes(data, offsets)
                length += len(words)
                document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                order = np.argsort(words, kind="stable")  # documents stay in order
                words = words[order][runs(words[order], document[order])]
                first = runs(words)
                part = np.empty(len(first), _COUNT)
                part["word"], part["holders"] = words[first], np.diff(np.append(first, len(words)))
                parts.append(part)
            if sum(map(len, parts)) > _HELD:
                yield rows(parts, length)
                parts, length = [], 0
        if parts:
            yield rows(parts, length)

    def add(group: pa.Table) -> pa.Table:
        counts = _merged(unpacked(group["counts"]))
        return pa.table({"bucket": group["bucket"][:1], "counts": [counts[counts["holders"] > 1].tobytes()],
                         "length": [sum(group["length"].to_pylist())]})

    schema = "bucket long, counts binary, length long"
    return texts.mapInArrow(run, schema).groupBy("bucket").applyInArrow(add, schema)


def frequent(counts: DataFrame, least: int) -> np.ndarray:
    """The counts of words that at least so many documents hold, sorted by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = unpacked(batch.column(0))
            yield pa.RecordBatch.from_pydict({"counts": [found[found["holders"] >= least].tobytes()]})

    return unpacked(pa.array([r[0] for r in counts.select("counts").mapInArrow(run, "counts binary").collect()], pa.binary()))


def topics(corpus: Corpus, texts: pa.Array) -> np.ndarray:
    """For each text, the place in ``corpus.counts`` of its heaviest word there; -1 without any."""
    if not len(corpus.counts):
        return np.full(len(texts), -1)
    known, holders = corpus.counts["word"].copy(), corpus.counts["holders"].copy()
    out = []
    for _, data, offsets in text_groups(texts):
        words, starts = word_hashes(data, offsets)
        lengths = np.diff(starts)
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        held = known[place] == words
        document = np.repeat(np.arange(len(lengths)), lengths)
        keys = np.sort(document[held] * len(known) + place[held])
        first = runs(keys)
        document, place = np.divmod(keys[first], len(known))
        times = np.diff(np.append(first, len(keys)))
        weight = weights(corpus.documents, holders[place], times, lengths[document] / max(corpus.mean_length, 1))
        order = np.lexsort((weight, document))
        last = np.searchsorted(document, np.arange(len(lengths)), "right") - 1
        found = np.full(len(lengths), -1)
        some = np.flatnonzero(np.bincount(document, minlength=len(lengths)))
        found[some] = place[order[last[some]]]
        out.append(found)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def shard_by_topic(rows: DataFrame, corpus: Corpus, shards: int, salt: Column) -> DataFrame:
    """Add ``shard``: documents with the same heaviest word of ``corpus`` go to one shard or to neighbouring ones.

    Topics are laid end to end and cut into shards of equal size. So rare
    topics share a shard, and a frequent one is dealt over several by ``salt``.
    """
    @F.pandas_udf("long")
    def topic(text: pd.Series) -> pd.Series:
        return pd.Series(topics(corpus, pa.array(text, pa.large_string())))

    sizes = np.zeros(len(corpus.counts) + 1, np.int64)
    for place, size in rows.groupBy(topic("text")).count().collect():
        sizes[place] = size  # the last one is that of texts without a topic
    starts = np.cumsum(sizes) - sizes

    @F.pandas_udf("long")
    def shard(text: pd.Series, salt: pd.Series) -> pd.Series:
        place = topics(corpus, pa.array(text, pa.large_string()))
        at = starts[place] + sizes[place] * ((salt.to_numpy() % (1 << 30)) / (1 << 30))
        return pd.Series(np.minimum((at * shards / max(1, sizes.sum())).astype(np.int64), shards - 1))

    return rows.withColumn("shard", shard("text", salt))


def counts_of_shards(rows: DataFrame, counts: DataFrame, known: np.ndarray) -> DataFrame:
    """By ``shard``, packed counts over the corpus of the words that several of its documents hold, without ``known``."""

    def wanted(group: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        parts = []
        for _, data, offsets in text_groups(shard["text"].combine_chunks()):
            words, starts = word_hashes(data, offsets)
            document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            order = np.argsort(words, kind="stable")
            parts.append(words[order][runs(words[order], document[order])])
        words = np.sort(np.concatenate(parts))
        first = runs(words)
        words = words[first][np.diff(np.append(first, len(words))) > 1]
        words = words[~np.isin(words, known["word"])]
        part = np.zeros(len(words), _COUNT)
        part["word"] = words
        held, packed = _dealt(part)
        return pa.table({"bucket": held, "shard": np.full(len(held), group[0].as_py()), "words": pa.array(packed, pa.binary())})

    def look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
        corpus = Corpus(0, 0, unpacked(counted["counts"]))
        found = []
        for words in asked["words"].to_pylist():
            part = np.frombuffer(words, _COUNT).copy()
            part["holders"] = corpus.holders(part["word"])
            found.append(part.tobytes())
        return pa.table({"shard": asked["shard"], "counts": pa.array(found, pa.binary())})

    asked = rows.groupBy("shard").applyInArrow(wanted, "bucket long, shard long, words binary")
    return (asked.groupBy("bucket").cogroup(counts.select("bucket", "counts").groupBy("bucket"))
            .applyInArrow(look_up, "shard long, counts binary"))
