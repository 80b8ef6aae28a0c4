"""Language identification: known words first, then shorter and shorter character n-grams.

A word seen in training is scored by its frequency in each language. Any other
word is scored by its longest known character n-grams: those of five letters
if one of them is known, else those of four, and so on down to single letters.
A text gets the language with the highest sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.sampling import hashed_sample

UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
#: Texts are scored this many at a time.
_TEXTS = 256
_REMEMBERED_TOKENS = 250_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each known word or n-gram its log frequency in every language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    longest_gram: int


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", *, key: str = "doc_id",
        max_documents: int = 8_000, words_per_language: int = 20_000, longest_gram: int = 5) -> LanguageModel:
    """Learn from rows with a text and a language.

    The fit reads a repeatable sample of about ``max_documents`` rows and keeps
    the ``words_per_language`` most frequent words of each language, which
    bounds the model. Rows without text or language are ignored.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = hashed_sample(rows.where("text is not null and lang is not null"), "key", max_documents)
    # scripts without spaces come in pieces of at most 40 letters
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,40}"), F.lit(0))
    counts = rows.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    kept = (counts.withColumn("place", F.row_number().over(frequent))
            .where(F.col("place") <= words_per_language).select("lang", "word", "count").collect())
    return _model([(r["lang"], r["word"], r["count"]) for r in kept], longest_gram)


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Index of every item, and its smoothed log frequency in every language."""
    index = {item: i for i, item in enumerate(sorted(set().union(*counts.values())))} if counts else {}
    table = np.full((len(index), len(languages)), 0.5)
    for column, language in enumerate(languages):
        for item, n in counts[language].items():
            table[index[item], column] += n
    return index, np.log(table / table.sum(axis=0, keepdims=True)) if len(index) else table


def _model(rows: list[tuple[str, str, int]], longest_gram: int) -> LanguageModel:
    languages = sorted({language for language, _, _ in rows})
    words: dict[str, Counter] = defaultdict(Counter)
    grams: dict[str, Counter] = defaultdict(Counter)
    for language, word, n in rows:
        words[language][word] += n
        marked = f" {word} "
        for size in range(1, longest_gram + 1):
            for start in range(len(marked) - size + 1):
                grams[language][marked[start:start + size]] += n
    return LanguageModel(languages, *_log_frequencies(words, languages), *_log_frequencies(grams, languages),
                         longest_gram)


class _Scorer:
    """Scores texts of one task, and remembers the tokens (runs without white space) seen lately."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        #: By token: the sum over its words of the log frequencies, of each language's share, and of 1.
        self.table = np.zeros((0, 2 * len(self.model.languages) + 1), np.float32)

    def _grams(self, word: str) -> list[int]:
        marked = f" {word} "
        for size in range(min(self.model.longest_gram, len(marked)), 0, -1):
            found = [self.model.grams.get(marked[start:start + size]) for start in range(len(marked) - size + 1)]
            if found := [f for f in found if f is not None]:
                return found
        return []

    def _learn(self, tokens: list[str]) -> None:
        places, scores = [], []  # of known words
        grams, lengths, unseen = [], [], []
        for place, token in enumerate(tokens, len(self.rows)):
            self.rows[token] = place
            for word in _WORD.findall(token.lower()):
                if not any(map(str.isalpha, word)):  # numerals such as fractions
                    continue
                if (known := self.model.words.get(word)) is not None:
                    places.append(place)
                    scores.append(known)
                elif found := self._grams(word):
                    unseen.append(place)
                    grams += found
                    lengths.append(len(found))
                else:
                    unseen.append(place)
                    grams.append(-1)
                    lengths.append(1)
        table = self.model.word_scores[scores]
        if grams:
            # the last row stands for letters never seen: as likely in every language
            known = np.vstack([self.model.gram_scores, np.zeros(len(self.model.languages))])[grams]
            starts = np.cumsum([0, *lengths[:-1]])
            table = np.vstack([table, np.add.reduceat(known, starts) / np.array(lengths)[:, None]])
        likely = np.exp(table - table.max(axis=1, keepdims=True, initial=-np.inf))
        table = np.hstack([table, likely / likely.sum(axis=1, keepdims=True), np.ones((len(table), 1))])
        grown = np.zeros((len(self.rows), self.table.shape[1]), np.float32)
        grown[:len(self.table)] = self.table
        np.add.at(grown, places + unseen, table.astype(np.float32))
        self.table = grown

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the most likely language, and the mean share that it takes of each word's likelihood."""
        if len(self.rows) > _REMEMBERED_TOKENS:
            self._forget()
        split = [(text or "").split() for text in texts]
        self._learn(list(dict.fromkeys(t for tokens in split for t in tokens if t not in self.rows)))
        n, out = len(self.model.languages), []
        for tokens in split:
            total = self.table[list(map(self.rows.__getitem__, tokens))].sum(axis=0, dtype=np.float64)
            if total[-1] and n:
                best = int(total[:n].argmax())
                out.append((self.model.languages[best], float(min(1.0, total[n + best] / total[-1]))))
            else:
                out.append((UNDETERMINED, 0.0))
        return out


def identify(documents: DataFrame, model: LanguageModel, *, text: str = "text", keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1) for every row.

    The whole text counts. A null text, or one without letters, is ``und`` with
    score 0; ties go to the first language by name. Repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = [f for start in range(0, len(texts), _TEXTS) for f in scorer.score(texts[start:start + _TEXTS].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    rows = documents.select(*keep, F.col(text).alias("text to identify"))
    schema = documents.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)
