"""Phrases whose words keep together, mined from streams of exact counts.

Words, pairs and triples of words are counted one length after the other. A
phrase can't be more frequent than its parts, so only phrases whose parts were
frequent enough are counted at all; a sieve of fixed size holds the frequent
parts, and what it lets through too much is dropped by its own count.

The counts are then read as sorted streams. In prefix order a phrase lies next
to the counts of its first words, in suffix order next to those of its last
words. Merge joins walk both streams in step to give each cut of a phrase its
two sides, and each pair the triples that extend it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm import sieve
from matchlake.llm.words import mix, text_groups

#: Phrases have at most this many words.
LONGEST = 3
#: Each language's phrases are ranked in this many parts first.
_PARTS = 64

_BLANKS, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code for each byte, 0 for blanks and breaks; and the byte itself, A-Z in lower case."""
    codes = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 64, 256, dtype=np.uint64, endpoint=False)
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    codes = codes[lower]
    codes[list(_BLANKS + _BREAKS)] = 0
    return codes, lower


_CODES, _LOWER = _tables()
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of some texts begins and ends, its hash, and the piece it is in. Pieces never span texts."""
    codes = _CODES[data]
    solid = np.concatenate([[False], codes != 0, [False]])
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    edges = solid[1:] != solid[:-1]
    begins = edges & solid[1:]
    begins[inner] |= solid[inner + 1]
    ends = edges & solid[:-1]
    ends[inner] |= solid[inner]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(begins):
        return begins, ends, np.zeros(0, np.uint64), begins
    # a polynomial over the word's own bytes: sums of the whole are taken apart by the inverse power
    powers = np.full(len(data), _STEP)
    powers[0] = 1
    powers = powers.cumprod(dtype=np.uint64)
    inverse = np.full(len(data), np.uint64(pow(int(_STEP), -1, 1 << 64)))
    inverse[0] = 1
    hashes = np.add.reduceat(codes * powers, begins) * inverse.cumprod(dtype=np.uint64)[begins]
    breaks = _IS_BREAK[data].astype(np.int64)
    np.add.at(breaks, inner, 1)
    return begins, ends, mix(hashes), breaks.cumsum()[begins]


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of bytes as lower-case strings."""
    offsets = np.concatenate([[0], (ends - begins).cumsum()])
    places = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
    return pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                  pa.py_buffer(_LOWER[data[places]])]).cast(pa.string())


def _counted(documents: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """How often each phrase of ``size`` words occurs: ``lang``, ``phrase``, ``key`` (a hash of both) and ``a``.

    With ``frequent``, only phrases are counted whose parts of one word less pass that sieve.
    """
    held = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            seeds = np.array([zlib.crc32(lang.encode()) for lang in langs.to_pylist()], np.uint64)
            for first, data, offsets in text_groups(batch.column(1)):
                begins, ends, hashes, piece = _words(data, offsets)
                text = first + np.searchsorted(offsets, begins, "right") - 1
                starts = np.arange(len(begins) - size + 1)
                starts = starts[piece[starts] == piece[starts + size - 1]]
                keys = lambda at, words: _phrase_keys(hashes, at, words, seeds[text[at]])
                if held.value is not None:
                    for shift in (0, 1):
                        starts = starts[sieve.passes(held.value, keys(starts + shift, size - 1))]
                found, at, times = np.unique(keys(starts, size), return_index=True, return_counts=True)
                at = starts[at]
                words = [_strings(data, begins[at + place], ends[at + place]) for place in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(text[at])), pc.binary_join_element_wise(*words, " ") if size > 1 else words[0],
                     pa.array(found.view(np.int64)), pa.array(times)], ["lang", "phrase", "key", "a"])

    return (documents.mapInArrow(run, "lang string, phrase string, key long, a long")
            .groupBy("lang", "phrase", "key").agg(F.sum("a").alias("a")))


def _phrase_keys(hashes: np.ndarray, at: np.ndarray, words: int, seeds: np.ndarray) -> np.ndarray:
    total = seeds
    for place in range(words):
        total = mix(total * _STEP + hashes[at + place])
    return total


def mine(documents: DataFrame, *, text: str = "text", lang: str = "lang", fewest: int = 10, top: int = 2_000,
         covered: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that hold together best.

    Words are split at blanks and at the marks and line ends that no phrase
    spans, A-Z in lower case. A phrase counts from ``fewest`` occurrences on. It
    is cut where that explains it best, into parts that occur ``l`` and ``r``
    times, and scores a million times ``a * a / (l * r)``, rounded down. A phrase is left out if a
    longer one makes up ``covered`` hundredths of its occurrences. A null language is
    ``und``; null and empty texts have no words, and repeated rows count each.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    documents = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    words = _counted(documents, 1, None).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    counts = [words.where(F.col("a") >= fewest)]
    for size in range(2, LONGEST + 1):
        frequent = sieve.build(counts[-1].select("key"))
        counts.append(_counted(documents, size, frequent).where(F.col("a") >= fewest).checkpoint())
    every = counts[0].unionByName(counts[1]).unionByName(counts[2]).select("lang", "phrase", "a")

    first = lambda n: F.substring_index("phrase", " ", n)
    last = lambda n: F.substring_index("phrase", " ", -n)
    cut = lambda k, size: F.struct(F.lit(k).alias("k"), first(k).alias("head"), last(size - k).alias("tail"))
    cuts = [of_size.select("lang", "phrase", "a", F.explode(F.array(*(cut(k, size) for k in range(1, size)))).alias("cut"))
            for size, of_size in enumerate(counts[1:], 2)]
    cuts = cuts[0].union(cuts[1]).select("lang", "phrase", "a", "cut.*")

    # in prefix order, heads meet the counts of the same first words; in suffix order, tails those of the same last words
    by_head = cuts.join(every.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")).hint("merge"), ["lang", "head"])
    by_tail = by_head.join(every.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")).hint("merge"), ["lang", "tail"])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.expr("cast(1000000 as decimal(7,0)) * (x * x) div (y * z)")
    scored = (by_tail.withColumns({"x": exact("a"), "y": exact("l"), "z": exact("r")}).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))

    longer = cuts.where(F.instr("head", " ") > 0).select("lang", F.col("head").alias("phrase"), F.col("a").alias("longer")).union(
        cuts.where(F.instr("tail", " ") > 0).select("lang", F.col("tail").alias("phrase"), F.col("a").alias("longer")))
    extended = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = (scored.join(extended.hint("merge"), ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
             .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(_PARTS)).alias("part")
    best = (alone.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
