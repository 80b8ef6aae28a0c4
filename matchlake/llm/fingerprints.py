"""Fingerprints of texts by consistent weighted sampling.

A text is a set of weighted terms: its pairs of neighbouring words, weighted by
how often each occurs. Each of the fingerprint's samples picks one term with
its weight level, by gamma and uniform variates fixed for the term. Two texts
pick alike with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights divided by the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import mix, shingle_hashes, text_groups, word_hashes

#: Samples of a fingerprint, each written as four hexadecimal digits.
SAMPLES = 64
#: Rows of each table of variates. A term has a row of either table, by different bits of its hash,
#: so unlike terms count as one only if both rows agree: once in 2**32 pairs.
_ROW_BITS = 16
#: Terms sampled at a time.
_TERMS = 1 << 14


@cache
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row and sample: the log of c in one table, the step r and the uniform shift in the other.

    Both c and r are gamma(2).
    """
    random = np.random.Generator(np.random.PCG64(11))
    shape = (1 << _ROW_BITS, SAMPLES)
    return (np.log(random.standard_gamma(2, shape, np.float32)), random.standard_gamma(2, shape, np.float32),
            random.random(shape, np.float32))


def _lead(step: np.ndarray, shift: np.ndarray, level: np.ndarray | np.float32) -> np.ndarray:
    """By how much a term's level lowers its priority, which is the log of c without it."""
    return step * (level - shift + np.float32(1))


@cache
def _single() -> np.ndarray:
    """The lead of terms that occur once: their level is 0."""
    _, step, shift = _variates()
    return _lead(step, shift, np.float32(0))


def _terms(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: 40 bits of its hash, weight, and text."""
    pairs, pair_starts = shingle_hashes(hashes, starts, 2)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(pair_starts))
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys & np.uint64((1 << 40) - 1)).astype(np.int64), weights, (keys >> np.uint64(40)).astype(np.int64)


def _samples(terms: np.ndarray, weights: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """The lowest priority of each text's terms, for every sample."""
    lowest = np.full((n_texts, SAMPLES), np.inf, np.float32)
    all_log_c, steps, shifts = _variates()
    last = (1 << _ROW_BITS) - 1
    for start in range(0, len(terms), _TERMS):
        part = slice(start, start + _TERMS)
        weight, text = weights[part], texts[part]
        row, other = terms[part] & last, (terms[part] >> _ROW_BITS) & last
        lead = _single()[other]
        if len(often := np.flatnonzero(weight > 1)):
            step, shift = steps[other[often]], shifts[other[often]]
            level = np.floor(np.log(weight[often].astype(np.float32))[:, None] / step + shift)
            lead[often] = _lead(step, shift, level)
        priorities = np.subtract(all_log_c[row], lead, out=lead)
        begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        found = text[begins]
        lowest[found] = np.minimum(lowest[found], np.minimum.reduceat(priorities, begins, axis=0))
    return lowest


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for _, data, offsets in text_groups(texts):
        lowest = _samples(*_terms(*word_hashes(data, offsets)), len(offsets) - 1)
        # a priority names its term and level, so 16 bits of its hash stand for the sample
        codes = (mix(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(">u2")
        out += [row.tobytes().hex() for row in codes]
    return pa.array(out, pa.string())


def fingerprint(documents: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps the new name to the text's.

    Whole texts count. Equal texts have equal fingerprints; null, empty and
    blank texts share one. Other columns stay as they are.
    """
    names = documents.columns
    places = [names.index(column) for column in texts.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_fingerprints(batch.column(place)) for place in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*names, *texts])

    return documents.mapInArrow(run, documents.withColumns({name: F.lit("") for name in texts}).schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' similarity, 0 to 1."""
    at = F.sequence(F.lit(1), F.lit(4 * SAMPLES), F.lit(4))
    return F.size(F.filter(at, lambda i: F.substring(one, i, F.lit(4)) == F.substring(other, i, F.lit(4)))) / SAMPLES
