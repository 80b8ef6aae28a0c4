"""Column helpers on small made-up values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F
from matchlake.functions import labels, values
from matchlake.operators import staging
from matchlake.sources import tables
from tests.conftest import data_dir
from tests.helpers import spark_rows


def one_column(spark, items, dtype="string"):
    return spark.createDataFrame([(v,) for v in items], f"v {dtype}")


def test_loose_numbers(spark):
    df = one_column(spark, ["12", "-3", "7.5", "x", None, "99999999999", " 4", "1e3"])
    got = [tuple(r) for r in df.select(values.to_int("v"), values.to_long("v"), values.to_double("v")).collect()]
    assert got == [(12, 12, 12.0), (-3, -3, -3.0), (None, None, 7.5), (None, None, None), (None, None, None),
                   (None, 99999999999, 99999999999.0), (None, None, 4.0), (None, None, 1000.0)]


def test_polymorphic_fields(spark):
    df = one_column(spark, ['{"name":"Park","number":41000}', "Ground", "900", None])
    got = [tuple(r) for r in df.select(values.text_or_object_field("v", "name"),
                                      values.number_or_object_int("v", "number")).collect()]
    assert got == [("Park", 41000), ("Ground", None), ("900", 900), (None, None)]


def test_timestamps(spark):
    df = one_column(spark, ["2024-08-18T19:30:00.000Z", "not a time", None])
    got = [r[0] for r in df.select(values.to_utc_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2024, 8, 18, 19, 30) and got[1:] == [None, None]


def test_labels_keep_their_null_rules(spark):
    rows = [(2, 1, 7.5), (1, 1, 6.5), (0, 3, 5.5), (None, 1, None)]
    df = spark.createDataFrame(rows, "h int, a int, r double")
    got = [tuple(r) for r in df.select(
        labels.match_result(F.col("h"), F.col("a")), labels.match_result_or_draw(F.col("h"), F.col("a")),
        labels.side_result(F.lit("home"), F.col("h"), F.col("a")), labels.rating_band(F.col("r")),
        labels.matchup_label(F.lit("A"), F.lit(None).cast("string")),
        labels.score_label(F.col("h"), F.col("a"))).collect()]
    assert got == [("home_win", "home_win", "win", "excellent", None, "2-1"),
                   ("draw", "draw", "draw", "good", None, "1-1"),
                   ("away_win", "away_win", "loss", "average", None, "0-3"),
                   (None, "draw", "loss", "poor", None, None)]


def test_landing_keys(spark):
    df = spark.createDataFrame([("Zanlin Town", "2024/2025", 3000001)], "t string, s string, m long")
    assert df.select(labels.landing_key(F.col("t"), F.col("s"), F.col("m"))).first()[0] == \
        "raw/json/Zanlin Town/2024_2025/3000001.json"


def test_union_of_sides_equals_one_pass(spark):
    from matchlake.operators.documents import current_parsed
    docs = current_parsed(tables.match_documents(spark, data_dir("odd")), *staging.TEAM_PARTS)
    one_pass = staging.dim_teams_from(docs, "2030-01-01 00:00:00")
    union = staging.union_team_sides(docs, "2030-01-01 00:00:00")
    assert spark_rows(one_pass, one_pass.columns) == spark_rows(union, one_pass.columns)
    home = staging.teams_by_side(one_pass, "home")
    assert "home_stadium_name" in home.columns and home.count() == docs.count()


def test_to_double_takes_numbers_only(spark):
    texts = ["7.1", "-3", ".5", "1e3", " 2 ", "58d", "1.5f", "NaN", "Infinity", "410 (88%)", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(values.to_double("t")).collect()]
    assert got == [7.1, -3.0, 0.5, 1000.0, 2.0] + [None] * 7
