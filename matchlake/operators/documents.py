"""Parse landed bodies and pick one current document per match.

``match_documents`` holds every landed file: copies of one match under two
team folders, re-deliveries of the same file, later corrections and broken
bodies. Everything downstream reads the *current document* of a match: the
eligible copy with the latest ``loaded_at`` (ties: greatest ``source_file``,
then greatest body text).

Scale notes: validity and the match id come from one ``from_json`` that reads
a single field, and the document schema is parsed only for the kept copy.
The choice of the current copy is a ``groupBy(match_id)`` whose partial
aggregation collapses repeated copies map-side, so a match landed many times
ships one row per map partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.json import path_match_id
from matchlake.functions.values import to_long
from matchlake.sources.document_schema import DOCUMENT_SCHEMA, GENERAL_ID_SCHEMA


def _enclosed(body: Column) -> Column:
    """The body as the only element of a list.

    Spark's JSON reader stops at the end of the first value. Inside a list,
    text after that value makes the whole invalid.
    """
    return F.concat(F.lit('{"documents":['), body, F.lit("]}"))


def _probe(body: Column, document: T.StructType) -> Column:
    """Read a few fields of a body: ``documents``, and ``_corrupt``, which is null for JSON objects only."""
    schema = T.StructType([T.StructField("documents", T.ArrayType(document)), T.StructField("_corrupt", T.StringType())])
    return F.from_json(_enclosed(body), schema, {"columnNameOfCorruptRecord": "_corrupt"})


def _probed(probe: Column) -> Column:
    """The fields read by ``_probe``; null unless the body is one JSON object."""
    return F.when(probe["_corrupt"].isNull() & (F.size(probe["documents"]) == 1), F.get(probe["documents"], 0))


# ``general`` read as raw text: any JSON value fits a string field, so the corrupt
# marker is set only for invalid JSON or a body that is not an object.
STATUS_PROBE_SCHEMA = T.StructType([T.StructField("general", T.StringType())])


def general_text(body: Column) -> Column:
    """A one-field struct with the text of ``general``; null unless the body is one JSON object."""
    return _probed(_probe(body, STATUS_PROBE_SCHEMA))


def probed_text(body: Column, *fields: str) -> Column:
    """The text of some top fields, read in one pass; null unless the body is one JSON object."""
    return _probed(_probe(body, T.StructType([T.StructField(name, T.StringType()) for name in fields])))


def parse_status(body: Column, probed: Column) -> Column:
    """empty, corrupt, not_object, no_general or ok, tested in that order (one tokenizer pass)."""
    one_field = F.concat(F.lit('{"document":'), body, F.lit("}"))  # a second value needs a name here
    return (F.when(body.isNull() | body.rlike(r"^\s*$"), "empty")
            .when(probed.isNotNull(), F.when(probed["general"].isNull(), "no_general").otherwise("ok"))
            .when(F.try_parse_json(_enclosed(body)).isNull() | F.try_parse_json(one_field).isNull(), "corrupt")
            .otherwise("not_object"))


def once(value: Column, name: str) -> Column:
    """``value`` as column ``name``, computed once per row.

    A one-element generator: the optimizer can't copy the expression into
    later filters and columns that use it.
    """
    return F.inline(F.array(F.struct(value.alias(name))))


def parse_match_document(match_documents: DataFrame) -> DataFrame:
    """One row per landed row with its parse status and both match ids.

    Columns: source_file, loaded_at, parse_status, match_id, path_match_id.
    """
    probed = match_documents.select("source_file", "loaded_at", "body", once(general_text(F.col("body")), "_p"))
    status = parse_status(F.col("body"), F.col("_p"))
    match_id = to_long(F.get_json_object(F.col("_p.general"), "$.matchId"))
    return probed.select(
        "source_file", "loaded_at",
        status.alias("parse_status"),
        F.when(status == "ok", match_id).alias("match_id"),
        path_match_id(F.col("source_file")).alias("path_match_id"),
    )


def quarantined_documents(match_documents: DataFrame) -> DataFrame:
    """Rows that do not parse into a document, with their raw text and status."""
    return (match_documents
            .select("source_file", "loaded_at", "body", once(general_text(F.col("body")), "_p"))
            .select("source_file", "loaded_at", "body", once(parse_status(F.col("body"), F.col("_p")), "parse_status"))
            .where(F.col("parse_status") != "ok"))


def bad_landings(match_documents: DataFrame) -> DataFrame:
    """Rows that can't be used, with their raw text and the ``reason``: the parse status, or ``no_match_id``."""
    match_id = to_long(F.get_json_object(F.col("_p.general"), "$.matchId"))
    status = parse_status(F.col("body"), F.col("_p"))
    return (match_documents.select("source_file", "loaded_at", "body", once(general_text(F.col("body")), "_p"))
            .select("source_file", "loaded_at", "body", path_match_id(F.col("source_file")).alias("path_match_id"),
                    once(F.when(status != "ok", status).when(match_id.isNull(), "no_match_id"), "reason"))
            .where("reason is not null"))


def with_match_id(documents: DataFrame) -> DataFrame:
    """Add ``match_id``: the readable ``general.matchId`` of a body that is one JSON object, else null.

    One narrow ``from_json`` yields both the id and whether the body is an
    object; the body is tokenized once here.
    """
    columns = documents.columns
    match_id = to_long(_probed(F.col("_p"))["general"]["matchId"])
    return (documents.select(*columns, _probe(F.col("body"), GENERAL_ID_SCHEMA).alias("_p"))
            .select(*columns, once(match_id, "match_id")))


def eligible_documents(match_documents: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object with a readable ``general.matchId``."""
    return (with_match_id(match_documents.select("source_file", "loaded_at", "body"))
            .select("match_id", "source_file", "loaded_at", "body").where(F.col("match_id").isNotNull()))


def current_documents(match_documents: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per match id: the kept landing, plus how many copies were seen.

    Columns: match_id, source_file, loaded_at, body, and (with counts) n_rows,
    the eligible rows of the match, and n_files, its distinct source files.
    """
    eligible = eligible_documents(match_documents)
    newest = F.max(F.struct("loaded_at", "source_file", "body")).alias("_kept")
    if with_counts:
        # One aggregate keeps the probe parse single. Spark plans the distinct count as a
        # first exchange on (match_id, source_file), where map-side merging leaves one body
        # per file and partition, then one on match_id carrying one merged body per match
        # and partition.
        grouped = eligible.groupBy("match_id").agg(
            newest, F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
        extra = [F.col("n_rows"), F.col("n_files")]
    else:
        grouped = eligible.groupBy("match_id").agg(newest)
        extra = []
    return grouped.select("match_id", F.col("_kept.source_file").alias("source_file"),
                          F.col("_kept.loaded_at").alias("loaded_at"),
                          F.col("_kept.body").alias("body"), *extra)


def _prune(dtype: T.DataType, paths: list[list[str]]) -> T.DataType:
    if any(len(p) == 0 for p in paths) or not isinstance(dtype, T.StructType):
        return dtype
    fields = []
    for field in dtype.fields:
        below = [p[1:] for p in paths if p[0] == field.name]
        if below:
            fields.append(T.StructField(field.name, _prune(field.dataType, below), field.nullable))
    return T.StructType(fields)


def sub_schema(*paths: str) -> T.StructType:
    """The document schema restricted to some parts, named by dotted paths.

    ``sub_schema("general", "content.lineup")`` keeps ``general`` whole and
    only ``lineup`` of ``content``. Parsing only what a job reads keeps the
    JSON reader from building objects it would throw away.
    """
    if not paths:
        return DOCUMENT_SCHEMA
    return _prune(DOCUMENT_SCHEMA, [p.split(".") for p in paths])


def parse_documents(documents: DataFrame, *parts: str) -> DataFrame:
    """Add ``doc``, the body parsed with the document schema (or some of its parts)."""
    return documents.select("*", once(F.from_json("body", sub_schema(*parts)), "doc"))


def current_parsed(match_documents: DataFrame, *parts: str) -> DataFrame:
    """Current documents with their parsed ``doc``: match_id, source_file, loaded_at, doc."""
    current = current_documents(match_documents, with_counts=False)
    return parse_documents(current, *parts).drop("body")
