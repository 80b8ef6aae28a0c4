"""The landed tables, read with fixed schemas.

Each reader takes the folder that holds the tables; ``<root>/<name>.parquet``
is one table. Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCH_DOCUMENTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FIXTURE_PAYLOADS = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TEAM_CONFIGS = T.StructType([
    T.StructField("config_path", T.StringType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("seasons", T.ArrayType(T.StringType())),
])

STAT_CATALOG = T.StructType([
    T.StructField("stat_key", T.StringType()),
    T.StructField("stat_title", T.StringType()),
    T.StructField("category_key", T.StringType()),
    T.StructField("value_kind", T.StringType()),
    T.StructField("first_season", T.StringType()),
])

SCHEMAS = {
    "match_documents": MATCH_DOCUMENTS,
    "fixture_payloads": FIXTURE_PAYLOADS,
    "team_configs": TEAM_CONFIGS,
    "stat_catalog": STAT_CATALOG,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_documents")


def fixture_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fixture_payloads")


def team_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_configs")


def stat_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_catalog")
