"""A catalogue of every field that match documents hold, at any depth and without a schema.

Each document is walked once. What its batch of documents holds is added up before anything
is shuffled, so the shuffle grows with the number of distinct paths.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.documents import current_documents, parse_documents
from matchlake.operators.staging import kickoff

#: Objects whose keys are data (names of players or statistics), not fields.
KEYED_BY_DATA = frozenset({
    "header.events.homeTeamGoals", "header.events.awayTeamGoals", "header.events.homeTeamRedCards", "header.events.awayTeamRedCards",
    "content.playerStats", "content.playerStats.*.stats[].stats"})


def walk(body: str) -> Counter:
    """How often each (path, type) occurs below the top object; objects with repeated keys count each of them."""
    found, left = Counter(), [("", 0, json.loads(body, object_pairs_hook=tuple))]
    while left:
        path, depth, value = left.pop()
        if isinstance(value, tuple):
            kind, by_data, before = "object", path in KEYED_BY_DATA, f"{path}." if depth else ""
            left += [(before + ("*" if by_data else key), depth + 1, inner) for key, inner in value]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", depth + 1, inner) for inner in value]
        else:
            kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number")
        if depth:  # the document itself is no field
            found[path, kind] += 1
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the fields of each batch of bodies and kickoffs."""
    for batch in batches:
        documents, occurrences, first, last = Counter(), Counter(), {}, {}
        for body, moment in zip(batch.column(0), batch.column(1).to_pylist()):
            found = walk(body.as_py())  # one text at a time: a batch of them takes several times its size
            documents.update(found.keys())
            occurrences.update(found)
            if moment is not None:
                for key in found:
                    first[key], last[key] = min(first.get(key, moment), moment), max(last.get(key, moment), moment)
        keys = list(documents)
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([path for path, _ in keys], pa.string()), "value_type": pa.array([kind for _, kind in keys], pa.string()),
            "documents": pa.array([documents[key] for key in keys], pa.int64()),
            "occurrences": pa.array([occurrences[key] for key in keys], pa.int64()),
            "first": pa.array([first.get(key) for key in keys], pa.int64()), "last": pa.array([last.get(key) for key in keys], pa.int64())})


def document_field_catalog(match_documents: DataFrame) -> DataFrame:
    """Every field path of the current documents with its value types, how often it occurs, and its first and last kickoff.

    A path joins keys with ``.`` and adds ``[]`` for each step into an array; keys that are data become ``*``.
    """
    current = parse_documents(current_documents(match_documents, with_counts=False), "general.matchTimeUTCDate")
    rows = current.select("body", F.unix_micros(kickoff(F.col("doc"))).alias("kickoff"))
    found = rows.mapInArrow(count_fields, "path string, value_type string, documents long, occurrences long, first long, last long")
    return found.groupBy("path", "value_type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_kickoff"), F.timestamp_micros(F.max("last")).alias("last_kickoff"))
