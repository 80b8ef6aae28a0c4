"""The stored result history and the profile of late data, against plain Python."""

import json
import os
from datetime import datetime, timedelta

import pytest

from matchlake import jobs
from matchlake.plans import history
from matchlake.session import work_root
from matchlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same

PROFILE = ["season", "matches", "median_landing_hours", "p95_landing_hours", "p95_settling_hours", "p99_settling_hours",
           "late_landings", "late_corrections"]


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_history_and_profile(spark, tables_dir):
    docs = bf.read(tables_dir, "match_documents")
    assert_same(jobs.match_result_history(spark, tables_dir), bf.match_result_history(docs), history.COLUMNS)
    assert_same(jobs.late_data_profile(spark, tables_dir), bf.late_data_profile(docs), PROFILE)


def made_up_landings():
    """Invented corrections of two matches over five days, with a file landed twice at one instant."""
    start = datetime(2024, 5, 1, 6)

    def row(match, day, score, hours=0, folder="a"):
        body = {"general": {"matchId": match, "matchTimeUTCDate": "2024-04-30T18:00:00Z", "parentLeagueSeason": "2023/2024"},
                "header": {"teams": [{"score": score}, {"score": 0}], "status": {"finished": True}}}
        return f"{folder}/{match}.json", start + timedelta(days=day, hours=hours), json.dumps(body)

    return [row(1, 0, 1), row(2, 0, 5), row(1, 1, 2), row(1, 1, 3), row(1, 1, 0, folder="Z"), row(2, 1, 5), row(1, 2, 3), row(1, 3, 1),
            row(1, 3, 4, hours=2), row(1, 4, 1), row(3, 35, 0), ("x", start, None), ("y", start, "[]"),
            ("header/9.json", start, '{"general": {"matchId": "9"}, "header": "none"}'), ("z", start, '{"general": [{"matchId": 8}]}')]


def test_days_extend_the_history_to_a_full_build(spark):
    rows = made_up_landings()
    landed = spark.createDataFrame(rows, tables.MATCH_DOCUMENTS)
    want = bf.match_result_history([dict(zip(("source_file", "loaded_at", "body"), r)) for r in rows])
    path = work_root(spark, "history")
    history.start_history(spark, path)
    days = sorted({r[1].date() for r in rows})
    for day in days:
        history.extend_history(spark, path, landed.where(f"date(loaded_at) = '{day}'"))
    assert_same(history.read_history(spark, path), want, history.COLUMNS)

    before = files(path.removeprefix("file:"))
    for day in days[:2] + days[-1:]:
        assert history.extend_history(spark, path, landed.where(f"date(loaded_at) = '{day}'")) == []
    assert files(path.removeprefix("file:")) == before

    later = spark.createDataFrame([("a/3.json", datetime(2024, 7, 1), rows[-5][2].replace('"score": 0', '"score": 7'))], tables.MATCH_DOCUMENTS)
    assert history.extend_history(spark, path, later) == ["2024-06"]
    after = files(path.removeprefix("file:"))
    assert {f: t for f, t in before.items() if "month=2024-05" in f} == {f: t for f, t in after.items() if "month=2024-05" in f}


@pytest.mark.parametrize("rows", [[]])
def test_no_landings(spark, rows):
    stored = history.build_history(spark, work_root(spark, "history"), spark.createDataFrame(rows, tables.MATCH_DOCUMENTS))
    assert stored.count() == 0 and history.late_data_profile(stored).count() == 0
