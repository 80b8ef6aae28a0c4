"""Every state of a match's result, stored as validity periods that each day's landings extend.

The current document of a match at any moment is the one landed last, so each
landing time of a match has one state. States are read from the landed bodies
before anything is shuffled: only these narrow rows move. A body itself moves only
if one file was landed twice at one instant with different results.

The table is stored by the month in which a match first landed. A day's
landings rewrite the months of the matches they touch, and nothing where they bring nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.values import to_long
from matchlake.operators.documents import once, probed_text, sub_schema
from matchlake.operators.staging import match_columns, season

#: What makes a version: a change of any of these.
RESULT = ["match_time_utc", "home_score", "away_score", "match_status"]
COLUMNS = ["match_id", "version", *RESULT, "valid_from", "valid_to", "is_current"]
#: More doubtful landings than this are joined without a broadcast.
_BROADCAST_ROWS = 1_000_000

_PARTS = sub_schema("general.matchId", "general.matchTimeUTCDate", "general.parentLeagueSeason", "header.teams", "header.status")


def _landings(match_documents: DataFrame) -> DataFrame:
    """``match_id``, ``loaded_at``, ``source_file``, ``state`` and ``body`` of every landed document."""
    # the large body is read once, down to the text of two small parts
    part = lambda name: F.when(F.col(f"_p.{name}").startswith("{"), F.col(f"_p.{name}"))
    text = F.concat(F.lit('{"general":'), part("general"), F.lit(',"header":'), F.coalesce(part("header"), F.lit("null")), F.lit("}"))
    read = (match_documents.select("source_file", "loaded_at", "body", once(probed_text(F.col("body"), "general", "header"), "_p"))
            .select("source_file", "loaded_at", "body", once(F.from_json(text, _PARTS), "doc")))
    columns = match_columns(F.col("doc"), F.lit(None).cast("timestamp"))
    state = F.struct(*[columns[name].alias(name) for name in RESULT], season(F.col("doc")).alias("season"))
    return (read.select(once(F.struct(to_long(F.col("doc.general.matchId")).alias("match_id"), state.alias("state")), "_m"),
                        "source_file", "loaded_at", "body")
            .select("_m.*", "source_file", "loaded_at", "body").where("match_id is not null"))


def result_states(match_documents: DataFrame) -> DataFrame:
    """The state of every match at each of its landing times: ``match_id``, ``loaded_at``, ``state``."""
    landings = _landings(match_documents)
    by_file = landings.groupBy("match_id", "loaded_at", "source_file").agg(F.min("state").alias("least"), F.max("state").alias("state"))
    last = F.max(F.struct("source_file", "state", "least")).alias("last")
    found = by_file.groupBy("match_id", "loaded_at").agg(last).select("match_id", "loaded_at", "last.*").checkpoint()

    doubtful = found.where("not state <=> least").select("match_id", "loaded_at", "source_file")
    if doubtful.count() <= _BROADCAST_ROWS:
        doubtful = F.broadcast(doubtful)
    settled = (landings.join(doubtful, ["match_id", "loaded_at", "source_file"])
               .groupBy("match_id", "loaded_at").agg(F.max(F.struct("body", "state"))["state"].alias("state")))
    return found.where("state <=> least").select("match_id", "loaded_at", "state").union(settled)


def _versions(known: DataFrame, states: DataFrame) -> DataFrame:
    """Current versions and what later states make of them.

    ``known`` has the stored current version of each match that has new ``states``, if it has one.
    """
    of_match = Window.partitionBy("match_id")
    in_order = of_match.orderBy("valid_from")
    rows = known.select("match_id", "month", "version", *RESULT, "season", "valid_from", "seen_until").unionByName(
        states.select("match_id", "state.*", F.col("loaded_at").alias("valid_from"), F.col("loaded_at").alias("seen_until")),
        allowMissingColumns=True)
    result = F.struct(*RESULT)
    before = F.lag(F.struct(result.alias("result"))).over(in_order)
    rows = rows.withColumns({
        "starts": before.isNull() | ~before["result"].eqNullSafe(result),
        # a match stays in the month of its first landing
        "month": F.first("month", ignorenulls=True).over(of_match),
        "first_landed": F.min("valid_from").over(of_match),
        "known_version": F.max("version").over(of_match),
        "season": F.max_by("season", "valid_from").over(of_match),
        "seen_until": F.max("seen_until").over(of_match)}).where("starts")
    place = F.row_number().over(in_order)
    return rows.select(
        "match_id", (F.coalesce("known_version", F.lit(1)) + place - 1).cast("int").alias("version"), *RESULT, "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), F.lead("valid_from").over(in_order).isNull().alias("is_current"),
        "season", "seen_until", F.coalesce("month", F.date_format("first_landed", "yyyy-MM")).alias("month"))


_STORED = ("match_id long, version int, match_time_utc timestamp, home_score int, away_score int, match_status string, "
           "valid_from timestamp, valid_to timestamp, is_current boolean, season string, seen_until timestamp, month string")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, with the ``season`` and last landing (``seen_until``) of each match."""
    return spark.read.schema(_STORED).parquet(path)


def start_history(spark: SparkSession, path: str) -> None:
    """Store an empty history."""
    spark.createDataFrame([], _STORED).write.partitionBy("month").parquet(path)


def extend_history(spark: SparkSession, path: str, landed: DataFrame) -> list[str]:
    """Apply landings to the stored history; returns the months that were rewritten.

    Landings of one instant have to come together, and days in order. What was applied
    before is left out, so a day can be applied again, also after a run that was cut off.
    """
    stored = read_history(spark, path)
    current = stored.where("is_current")
    seen = current.select("match_id", F.col("seen_until").alias("until"))
    states = (result_states(landed).join(seen, "match_id", "left").where("until is null or loaded_at > until").drop("until")).checkpoint()
    known = current.join(states.select("match_id").distinct(), "match_id", "left_semi")
    changed = _versions(known, states).checkpoint()
    months = [row.month for row in changed.select("month").distinct().collect()]
    if months:
        touched = stored.where(F.col("month").isin(months))
        replaced = changed.groupBy("match_id").agg(F.min("version").alias("from_version"))
        kept = touched.join(replaced, "match_id", "left").where("from_version is null or version < from_version").drop("from_version")
        # the months are read from the files that they replace, so they are written elsewhere first
        (kept.unionByName(changed).checkpoint().repartition("month", F.pmod("match_id", F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return sorted(months)


def build_history(spark: SparkSession, path: str, match_documents: DataFrame, days: int = 2) -> DataFrame:
    """Store the history of all landings, the last ``days`` landing days one by one; returns its versions."""
    start_history(spark, path)
    day = F.to_date("loaded_at")
    last = [row[0] for row in match_documents.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(days).collect()][::-1]
    extend_history(spark, path, match_documents.where(day < last[0]) if last else match_documents)
    for each in last:
        extend_history(spark, path, match_documents.where(day == F.lit(each)))
    return read_history(spark, path)


def late_data_profile(history: DataFrame, lookback_days: int = 7) -> DataFrame:
    """How late documents land and settle per season, in hours after kickoff.

    Quantiles are values at a rank. Counts per hour tell in which hour a rank
    lies, and only the distinct values of that hour are put in order, so no task sorts a season.
    """
    hours = lambda moment: (F.unix_micros(moment) - F.unix_micros("match_time_utc")) / F.lit(3_600_000_000.0)
    first = history.groupBy("match_id").agg(F.min("valid_from").alias("landed"))
    delays = (history.where("is_current and match_time_utc is not null").join(first, "match_id")
              .select("season", hours(F.col("landed")).alias("landing"), hours(F.col("valid_from")).alias("settling"))).checkpoint()
    late = lookback_days * 24
    totals = delays.groupBy("season").agg(
        F.count("*").alias("matches"), F.count_if(F.col("landing") > late).alias("late_landings"),
        F.count_if((F.col("settling") > late) & (F.col("landing") <= late)).alias("late_corrections"))

    values = delays.select("season", F.explode(F.create_map(F.lit("landing"), "landing", F.lit("settling"), "settling")).alias("delay", "value"))
    values = values.groupBy("season", "delay", F.floor("value").alias("hour"), "value").agg(F.count("*").alias("times"))
    wanted = F.explode(F.array(*[F.struct(F.lit(delay).alias("delay"), F.lit(percent).alias("percent"))
                                 for delay, percent in (("landing", 50), ("landing", 95), ("settling", 95), ("settling", 99))]))
    ranks = totals.select(F.col("season").alias("of"), "matches", wanted.alias("wanted")).select(
        "of", "wanted.*", F.floor((F.col("wanted.percent") * F.col("matches") + 99) / 100).alias("rank"))

    def reached(counts: DataFrame, ranks: DataFrame, keys: list[str], by: str) -> DataFrame:
        """Where the running count reaches each rank, and how many come before that place."""
        upto = F.sum("times").over(Window.partitionBy("season", *keys).orderBy(by))
        counts = counts.withColumn("upto", upto)
        same = F.col("season").eqNullSafe(F.col("of"))
        return (counts.join(ranks, keys).where(same & (F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("times") < F.col("rank")))
                .withColumn("rank", F.col("rank") - (F.col("upto") - F.col("times"))))

    by_hour = values.groupBy("season", "delay", "hour").agg(F.sum("times").alias("times"))
    in_hour = reached(by_hour, ranks, ["delay"], "hour").select("of", "delay", "percent", "hour", "rank")
    found = reached(values, in_hour, ["delay", "hour"], "value")
    at = lambda delay, percent: F.max(F.when((F.col("delay") == delay) & (F.col("percent") == percent), F.col("value")))
    quantiles = found.groupBy("of").agg(at("landing", 50).alias("median_landing_hours"), at("landing", 95).alias("p95_landing_hours"),
                                        at("settling", 95).alias("p95_settling_hours"), at("settling", 99).alias("p99_settling_hours"))
    return totals.join(quantiles, F.col("season").eqNullSafe(F.col("of"))).select(
        "season", "matches", "median_landing_hours", "p95_landing_hours", "p95_settling_hours", "p99_settling_hours",
        "late_landings", "late_corrections")
