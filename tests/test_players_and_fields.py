"""Line-up strength, on-pitch records and the field catalogue, against plain Python."""

import json
import tracemalloc
from datetime import datetime

import pyarrow as pa

from matchlake.operators import fields, players
from matchlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same

STRENGTH = ["match_id", "side", "team_id", "kickoff", "starters", "rated_starters", "lineup_rating", "absent", "absent_rating"]
RECORD = ["player_id", "season", "matches", "minutes", "goals_for", "goals_against", "goal_difference"]
CATALOG = ["path", "value_type", "documents", "occurrences", "first_kickoff", "last_kickoff"]


def test_equal_plain_python(spark, tables_dir):
    documents = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    assert_same(players.lineup_strength(documents), bf.lineup_strength(current), STRENGTH)
    assert_same(players.player_on_pitch_record(documents), bf.player_on_pitch_record(current), RECORD)
    assert_same(fields.document_field_catalog(documents), bf.document_field_catalog(current), CATALOG)


def made_up_matches(last_rating):
    """Two invented matches with a red card, a late goal and a player listed twice."""
    def match(match_id, day, rating):
        player = lambda n, **more: {"id": n, "name": f"p{n}", "performance": {"rating": rating} | more}
        change = lambda kind, time: {"substitutionEvents": [{"type": kind, "time": time}]}
        lineup = {"homeTeam": {"id": 1, "starters": [player(1), player(1), player(2, **change("subOut", 60))], "subs": [player(3, **change("subIn", 95))],
                               "unavailable": [player(4)]}, "awayTeam": {"id": 2, "starters": [player(4), player(5)]}}
        goal = lambda minute: [{"time": minute, "playerId": 1}]
        events = {"homeTeamGoals": {"p1": goal(10) + goal(93)}, "awayTeamGoals": {"p5": goal(60)}, "homeTeamRedCards": {"p1": goal(50)}}
        return {"general": {"matchId": match_id, "matchTimeUTCDate": f"2024-05-0{day}T18:00:00Z", "parentLeagueSeason": "2023/2024"},
                "header": {"status": {"finished": True}, "events": events}, "content": {"lineup": lineup}}

    return [(f"a/{n}.json", datetime(2024, 5, 9), json.dumps(match(n, n, rating))) for n, rating in ((1, 6.5), (2, last_rating))]


def test_stints_ratings_and_odd_keys(spark):
    rows = made_up_matches("7.5")
    current = bf.current_documents([dict(zip(("source_file", "loaded_at", "body"), r)) for r in rows])
    landed = spark.createDataFrame(rows, tables.MATCH_DOCUMENTS)
    assert_same(players.player_on_pitch_record(landed), bf.player_on_pitch_record(current), RECORD)
    strength = players.lineup_strength(landed)
    assert_same(strength, bf.lineup_strength(current), STRENGTH)
    # a match's own ratings change none of its rows
    other = players.lineup_strength(spark.createDataFrame(made_up_matches("1.0"), tables.MATCH_DOCUMENTS))
    assert sorted(map(tuple, strength.collect())) == sorted(map(tuple, other.collect()))


def test_walk_counts_every_value():
    found = fields.walk('{"": {"a.b": [1, [true, null]], "a": "x"}, "content": {"playerStats": {"7": {"id": 1}, "8": {"id": "1"}}}, "k": 1, "k": 2.5}')
    assert found == {("", "object"): 1, (".a.b", "array"): 1, (".a.b[]", "number"): 1, (".a.b[]", "array"): 1, (".a.b[][]", "boolean"): 1,
                     (".a.b[][]", "null"): 1, (".a", "string"): 1, ("content", "object"): 1, ("content.playerStats", "object"): 1,
                     ("content.playerStats.*", "object"): 2, ("content.playerStats.*.id", "number"): 1, ("content.playerStats.*.id", "string"): 1,
                     ("k", "number"): 2}


def test_bodies_are_read_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"body": [json.dumps({"a": "x" * 100_000})] * 200, "kickoff": pa.nulls(200, pa.int64())})
    tracemalloc.start()
    found = list(fields.count_fields([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].to_pylist() == [{"path": "a", "value_type": "string", "documents": 200, "occurrences": 200, "first": None, "last": None}]
    assert peak < batch.nbytes / 10
