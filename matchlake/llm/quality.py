"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad. Features of the line and of its two neighbours say
which, and so do the labels next to it. The forward-backward algorithm gives
each line's probability of being good; their mean, weighted by length, says how
good the document is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.sampling import labelled_sample
from matchlake.llm.words import text_groups, word_hashes

#: Kinds of bytes: white space, lower case and other letters, upper case, digits, punctuation, symbols.
_SPACE, _LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = _SPACE
    kinds[ord("a"):ord("z") + 1] = kinds[0x80:] = _LETTER
    kinds[ord("A"):ord("Z") + 1] = _UPPER
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[list(b".,;:?'\"()-")] = _PUNCTUATION
    return kinds


_KINDS = _byte_kinds()
#: Features of one line; with those of its neighbours and a constant they make up a row.
_OWN = 16


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, log potentials of neighbouring labels, and how a document's mean becomes its score."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    shift: float


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that isn't empty, and where each text's lines start (with the end)."""
    if not len(data):
        return np.zeros((0, 3 * _OWN + 1), np.float32), np.zeros(0), np.zeros(len(offsets), np.int64)
    begins = np.unique(np.concatenate([offsets[offsets < len(data)], np.flatnonzero(data[:-1] == 10) + 1]))
    lengths = np.diff(np.append(begins, len(data))).astype(np.float64)
    kinds = _KINDS[data]
    counts = [np.add.reduceat(kinds == kind, begins, dtype=np.int32) for kind in range(6)]
    solid = lengths - counts[_SPACE]
    starts_word = kinds != _SPACE
    starts_word[1:] &= kinds[:-1] == _SPACE
    words = np.maximum(np.add.reduceat(starts_word, begins, dtype=np.int32), 1)
    upper, digit, punctuation, symbol = (counts[k] / np.maximum(solid, 1) for k in (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL))
    hashes, line_words = word_hashes(data, np.append(begins, len(data)))
    again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[:len(hashes) + 1]
    again = np.maximum(again[np.maximum(line_words[1:] - 1, 0)] - again[np.minimum(line_words[:-1], len(again) - 1)], 0) / words
    own = np.stack([again, again > 0.3, upper, digit, punctuation, symbol, upper > 0.3, digit > 0.3, punctuation > 0.2,
                    symbol > 0.01, symbol > 0.05, symbol > 0.15, np.minimum(solid / words, 30) / 10,
                    solid / words > 15, np.log1p(lengths) / 5, lengths < 20], axis=1).astype(np.float32)
    keep = solid > 0
    own, lengths = own[keep], lengths[keep]
    starts = np.searchsorted(begins[keep], offsets)
    rows = np.zeros((len(own), 3 * _OWN + 1), np.float32)
    rows[:, :_OWN], rows[:, -1] = own, 1
    rows[1:, _OWN:2 * _OWN] = own[:-1]
    rows[:-1, 2 * _OWN:-1] = own[1:]
    inner = starts[(starts < len(own))]
    rows[inner, _OWN:2 * _OWN] = 0  # a text's first line has no line before, its last none after
    rows[starts[1:][starts[1:] > 0] - 1, 2 * _OWN:-1] = 0
    return rows, lengths, starts


def marginals(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of neighbouring labels.

    ``scores`` are the lines' own log odds. All texts take each step together.
    """
    odds = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    own = np.stack([1 - odds, odds], axis=1)
    step = np.exp(transitions)
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    active = [int(n) for n in np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")]
    forward, backward = own.copy(), np.ones_like(own)
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        later = own[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = later @ step.T
        backward[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _ascend(weights: list[np.ndarray], gradient, steps: int, rate: float) -> None:
    """Adam: raise the function whose gradient is given, changing ``weights`` in place."""
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        for w, m, s, g in zip(weights, mean, square, gradient()):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)


def _fit_lines(rows: np.ndarray, starts: np.ndarray, good: np.ndarray, weights: np.ndarray, transitions: np.ndarray,
               steps: int) -> None:
    """Fit the field to labelled lines by maximum likelihood with a small penalty on large weights."""
    before = np.setdiff1d(np.arange(1, len(rows)), starts)
    labels = good.astype(int)
    seen = np.bincount(2 * labels[before - 1] + labels[before], minlength=4).reshape(2, 2)

    def gradient() -> tuple[np.ndarray, np.ndarray]:
        likely, pairs = marginals(rows @ weights, starts, transitions)
        return rows.T @ (good - likely) / len(rows) - 1e-4 * weights, (seen - pairs) / len(rows) - 1e-4 * transitions

    _ascend([weights, transitions], gradient, steps, 0.1)


def _document_means(likely: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of each text's lines; nan for texts without any."""
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (likely * lengths, lengths)]
    with np.errstate(invalid="ignore"):
        good, total = (s[starts[1:]] - s[starts[:-1]] for s in sums)
        return np.where(total > 0, good / total, np.nan)


def fit(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_documents: int = 3_000, rounds: int = 3) -> QualityModel:
    """Learn from documents labelled 1 (good) or 0.

    The fit reads a repeatable sample of about ``max_documents`` labels. Lines
    begin with the label of their document. After each round, lines of bad
    documents that look good become good, but for the worst line of each.
    Rows with a null text or label are ignored.
    """
    sample = labelled_sample(documents, labels, key, text, label, max_documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(0)):
                rows, lengths, starts = line_features(data, offsets)
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(1).slice(first, len(starts) - 1),
                    "lines": [rows[a:b].tobytes() for a, b in zip(starts, starts[1:])],
                    "lengths": [lengths[a:b].tobytes() for a, b in zip(starts, starts[1:])]})

    # ordered, so that the sums of the fit don't depend on the partitioning
    got = sorted((r for r in sample.mapInArrow(features, "label int, lines binary, lengths binary")
                  .collect() if r["lines"]), key=lambda r: (r["label"], bytes(r["lines"])))
    weights, transitions = np.zeros(3 * _OWN + 1), np.zeros((2, 2))
    if len({r["label"] for r in got}) < 2:
        return QualityModel(weights, transitions, 0.0, 0.0)
    lengths = np.concatenate([np.frombuffer(r["lengths"]) for r in got])
    lines = np.concatenate([np.frombuffer(r["lines"], np.float32) for r in got]).reshape(len(lengths), -1).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum([len(r["lengths"]) // 8 for r in got])])
    document = np.array([r["label"] for r in got], float)
    of = np.repeat(np.arange(len(got)), np.diff(starts))
    good = document[of]
    for _ in range(rounds):
        _fit_lines(lines, starts, good, weights, transitions, 60)
        likely, _ = marginals(lines @ weights, starts, transitions)
        worst = np.minimum.reduceat(likely, starts[:-1])[of]
        good = np.where(document[of] == 1, 1.0, (likely > 0.5) & (likely > worst))
    likely, _ = marginals(lines @ weights, starts, transitions)
    means = _log_odds(_document_means(likely, lengths, starts))
    scale = np.zeros(2)

    def gradient() -> tuple[np.ndarray]:
        miss = document - 1 / (1 + np.exp(-(scale[0] * means + scale[1])))
        return (np.array([(miss * means).mean(), miss.mean()]) - 1e-3 * scale,)

    _ascend([scale], gradient, 400, 0.05)
    return QualityModel(weights, transitions, float(scale[0]), float(scale[1]))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def score(documents: DataFrame, model: QualityModel, *, text: str = "text", keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``score``, the probability that the whole text is good.

    Null, empty and blank texts score 0. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_groups(batch.column(batch.num_columns - 1)):
                rows, lengths, starts = line_features(data, offsets)
                likely, _ = marginals(rows @ model.weights, starts, model.transitions)
                means = _document_means(likely, lengths, starts)
                probable = 1 / (1 + np.exp(-(model.slope * _log_odds(means) + model.shift)))
                scores.append(np.where(np.isnan(means), 0.0, probable))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores))], [*keep, "score"])

    rows = documents.select(*keep, F.col(text).alias("text to score"))
    return rows.mapInArrow(run, documents.select(*keep).withColumn("score", F.lit(0.0)).schema)
