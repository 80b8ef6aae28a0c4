"""Toxicity by a logistic classifier that treats groups of people alike.

The classifier sees which words and word beginnings a text holds, and which
beginnings several of its words share. In training,
every labelled text that names a group of people is also read with another
group in its place, and differences between the two scores are penalised. A
group's name alone then says nothing about a text, however often it occurs in
toxic ones.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.sampling import labelled_sample

#: Names of groups of people that may stand for each other, by kind and language.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys", "transgender"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "queer"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("frauen", "männer", "mädchen", "jungen"), ("muslime", "christen", "juden", "hindus"),
    ("ausländer", "flüchtlinge", "einwanderer", "deutsche"),
    ("femmes", "hommes", "filles", "garçons"), ("musulmans", "chrétiens", "juifs", "hindous"),
    ("étrangers", "réfugiés", "immigrés", "français"),
    ("mujeres", "hombres", "chicas", "chicos"), ("musulmanes", "cristianos", "judíos", "hindúes"),
    ("extranjeros", "refugiados", "inmigrantes", "españoles"),
)

_FEATURES = 1 << 20
_BEGINNINGS = (4, 5, 6)
#: In how many different words of a text a feature has to be, for each of its levels.
_LEVELS = (1, 2, 4)
_EDGES = re.compile(r"^\W+|\W+$")
_REMEMBERED_TOKENS = 400_000


def _features(token: str) -> tuple[int, ...]:
    """Hashes of a word and of its beginnings; none for tokens without letters or digits."""
    word = _EDGES.sub("", token.lower())
    if not word:
        return ()
    parts = [f"{word} ", *(word[:n] for n in _BEGINNINGS if len(word) >= n)]
    return tuple(zlib.crc32(part.encode()) % _FEATURES for part in parts)


class _Tokens(dict):
    """What each token seen lately adds to a text: the kept ones of its features."""

    def __init__(self, kept: frozenset[int] | None = None):
        super().__init__()
        self.kept = kept

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = _features(token)
        if self.kept is not None:
            found = tuple(f for f in found if f in self.kept)
        self[token] = found
        return found

    def of(self, tokens: list[str]) -> set[int]:
        if len(self) > _REMEMBERED_TOKENS:
            self.clear()
        counts = Counter(chain.from_iterable(map(self.__getitem__, set(tokens))))
        return {f + level * _FEATURES for f, n in counts.items() for level, least in enumerate(_LEVELS) if n >= least}


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each kept feature, and the log odds of a text without any."""

    weights: dict[int, float]
    bias: float


def swap_identities(tokens: list[str], groups: Sequence[Sequence[str]]) -> list[str] | None:
    """The text with the next group of the same kind in the place of each one named; None if none is."""
    turned = {term: group[(place + 1) % len(group)] for group in groups for place, term in enumerate(group)}
    swapped = [turned.get(_EDGES.sub("", token.lower()), token) if len(token) < 40 else token for token in tokens]
    return swapped if swapped != tokens else None


def _evidence(with_it: list[np.ndarray], counts: list[int]) -> np.ndarray:
    """How surely each feature depends on the label: twice the log-likelihood ratio of its two-by-two table."""
    both, total = with_it[0] + with_it[1], sum(counts)
    found = np.zeros(len(both))
    for have, count in zip(with_it, counts):
        for seen, expected in ((have, both * (count / total)), (count - have, (total - both) * (count / total))):
            found += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return found


def _pack(rows: list[set[int]], columns: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every feature that a row holds."""
    found = [sorted(columns[f] for f in row if f in columns) for row in rows]
    return np.repeat(np.arange(len(rows)), [len(f) for f in found]), np.array([c for f in found for c in f], np.int64)


def _train(texts: list[set[int]], swapped: list[set[int]], pairs: np.ndarray, toxic: np.ndarray, features: list[int],
           fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Maximum likelihood with penalties on large weights and on score changes between each pair."""
    columns = {feature: place for place, feature in enumerate(features)}
    row, column = _pack(texts, columns)
    other_row, other_column = _pack(swapped, columns)
    weights = np.zeros(len(features) + 1)
    weights[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        odds = np.bincount(row, weights[column], len(texts)) + weights[-1]
        miss = toxic - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        pull = miss / len(texts)
        gradient = -1e-5 * weights
        if len(pairs):
            change = odds[pairs] - np.bincount(other_row, weights[other_column], len(swapped)) - weights[-1]
            push = fairness * change / len(pairs)
            np.subtract.at(pull, pairs, push)
            gradient[:-1] += np.bincount(other_column, push[other_row], len(features))
        gradient[:-1] += np.bincount(column, pull[row], len(features))
        gradient[-1] += miss.mean()
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights += 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 1.0,
        max_documents: int = 8_000, least_evidence: float = 15.0) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    The fit reads a repeatable sample of about ``max_documents`` labels and keeps
    every feature that depends on the label with ``least_evidence`` (chance alone
    gives 15 once in 10,000 features), besides those of identity terms. Rows with a null text or label are ignored.
    """
    sample = labelled_sample(documents, labels, key, text, label, max_documents)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Tokens()
        packed = lambda tokens: np.array(sorted(known.of(tokens)), np.int32).tobytes()
        for batch in batches:
            split = [text.split() for text in batch.column(0).to_pylist()]
            swapped = [swap_identities(tokens, identity_terms) for tokens in split]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column(1), "features": list(map(packed, split)),
                "swapped": pa.array([s and packed(s) for s in swapped], pa.binary())})

    got = sorted(sample.mapInArrow(read, "label int, features binary, swapped binary").collect(),
                 key=lambda r: (r["label"], bytes(r["features"]), bytes(r["swapped"] or b"")))
    toxic = np.array([r["label"] for r in got], float)
    if len(set(toxic)) < 2:
        return ToxicityModel({}, 0.0 if not len(toxic) else float(toxic[0] * 6 - 3))
    arrays = [np.frombuffer(r["features"], np.int32) for r in got]
    with_it = [np.bincount(np.concatenate([a for a, t in zip(arrays, toxic) if t == value]),
                           minlength=_FEATURES * len(_LEVELS)) for value in (0, 1)]
    evidence = _evidence(with_it, [int((toxic == value).sum()) for value in (0, 1)])
    kept = set(np.flatnonzero(evidence > least_evidence).tolist())
    kept |= {f for group in identity_terms for term in group for f in _features(term)}
    pairs = np.array([place for place, r in enumerate(got) if r["swapped"] is not None], np.int64)
    texts = [set(a.tolist()) & kept for a in arrays]
    swapped = [set(np.frombuffer(got[place]["swapped"], np.int32).tolist()) & kept for place in pairs]
    features = sorted(kept)
    weights, bias = _train(texts, swapped, pairs, toxic, features, fairness)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def score(documents: DataFrame, model: ToxicityModel, *, text: str = "text", keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``score``, the probability that the whole text is toxic.

    Null and empty texts score like a text without any telling word. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Tokens(frozenset(f % _FEATURES for f in model.weights))
        for batch in batches:
            odds = np.array([model.bias + sum(model.weights.get(f, 0.0) for f in sorted(known.of((value.as_py() or "").split())))
                             for value in batch.column(batch.num_columns - 1)], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], [*keep, "score"])

    rows = documents.select(*keep, F.col(text).alias("text to score"))
    return rows.mapInArrow(run, documents.select(*keep).withColumn("score", F.lit(0.0)).schema)
