"""One explicit schema for a landed match document.

Leaves that arrive as a number in one document and as text in another (ids,
scores, ratings, minutes, coordinates) are declared as strings: Spark keeps a
JSON number's text in a string field, so nothing is lost, and the
``matchlake.functions.values`` helpers decide afterwards what is readable.
Flags are declared boolean, so a flag written as text becomes null rather
than true. Fields that are either text or an object (stadium, attendance) are
strings too, which keeps an object as its JSON text for a second look.

Schema inference is never used: it is slow on large inputs and drifts with
the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


def _arr(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element)


HOME_AWAY = _struct(home=S, away=S)
TEAM_REF = _struct(id=S, name=S)

GOAL_EVENT = _struct(eventId=S, time=S, playerId=S, isHome=B, ownGoal=B,
                     newScore=_arr(S), assistPlayerId=S)
CARD_EVENT = _struct(eventId=S, time=S, playerId=S, isHome=B, card=S)

GENERAL = _struct(
    matchId=S, matchName=S, matchRound=S,
    teamColors=_struct(darkMode=HOME_AWAY, lightMode=HOME_AWAY,
                       fontDarkMode=HOME_AWAY, fontLightMode=HOME_AWAY),
    leagueId=S, leagueName=S, leagueRoundName=S, parentLeagueId=S,
    parentLeagueName=S, parentLeagueSeason=S, countryCode=S,
    homeTeam=TEAM_REF, awayTeam=TEAM_REF, coverageLevel=S,
    matchTimeUTC=S, matchTimeUTCDate=S, started=B, finished=B,
)

HEADER = _struct(
    teams=_arr(_struct(id=S, name=S, score=S)),
    status=_struct(utcTime=S, started=B, finished=B, cancelled=B, scoreStr=S, reason=S),
    events=_struct(
        homeTeamGoals=T.MapType(S, _arr(GOAL_EVENT)),
        awayTeamGoals=T.MapType(S, _arr(GOAL_EVENT)),
        homeTeamRedCards=T.MapType(S, _arr(CARD_EVENT)),
        awayTeamRedCards=T.MapType(S, _arr(CARD_EVENT)),
    ),
)

TIMELINE_EVENT = _struct(type=S, time=S, overloadTime=S, isHome=B, playerId=S, card=S,
                         swap=_arr(TEAM_REF), newScore=_arr(S), ownGoal=B)

FORM_ENTRY = _struct(result=S, resultString=S, score=S, date=_struct(utcTime=S),
                     home=TEAM_REF, away=TEAM_REF)

ROUND_FIXTURE = _struct(id=S, utcTime=S, roundId=S, homeScore=S, awayScore=S,
                        home=TEAM_REF, away=TEAM_REF, league=_struct(id=S))

MATCH_FACTS = _struct(
    infoBox=_struct(Stadium=S, Attendance=S, Referee=_struct(text=S, country=S),
                    Tournament=_struct(id=S, leagueName=S, roundName=S)),
    events=_struct(events=_arr(TIMELINE_EVENT)),
    teamForm=_arr(_arr(FORM_ENTRY)),
    matchesInRound=_arr(ROUND_FIXTURE),
)

PLAYER = _struct(
    id=S, name=S, firstName=S, lastName=S, age=S, countryName=S, countryCode=S,
    positionId=S, usualPlayingPositionId=S, shirtNumber=S,
    performance=_struct(rating=S, substitutionEvents=_arr(_struct(time=S, type=S))),
    unavailability=_struct(type=S, expectedReturn=S),
)

LINEUP_SIDE = _struct(id=S, name=S, formation=S, coach=TEAM_REF,
                      starters=_arr(PLAYER), subs=_arr(PLAYER), unavailable=_arr(PLAYER))

# A statistic item keeps its value pair as raw JSON text ("[58,42]"), so jobs
# can read the values as text and still tell a JSON number from a JSON string.
STAT_ITEM = _struct(title=S, key=S, type=S, highlighted=S, stats=S,
                    stat=_struct(value=S, total=S, type=S))
STAT_CATEGORY = _struct(title=S, key=S, stats=_arr(STAT_ITEM))

SHOT = _struct(id=S, eventType=S, teamId=S, playerId=S, playerName=S, x=S, y=S,
               min=S, minAdded=S, isBlocked=B, isOnTarget=B, expectedGoals=S,
               expectedGoalsOnTarget=S, shotType=S, situation=S, period=S, isOwnGoal=B)

PLAYER_STAT_ENTRY = _struct(
    id=S, name=S, teamId=S, teamName=S, isGoalkeeper=B,
    stats=_arr(_struct(title=S, key=S,
                       stats=T.MapType(S, _struct(key=S, stat=_struct(value=S, total=S, type=S))))),
)

H2H = _struct(summary=S, matches=_arr(_struct(time=_struct(utcTime=S), home=TEAM_REF,
                                                away=TEAM_REF, status=_struct(scoreStr=S))))

CONTENT = _struct(
    matchFacts=MATCH_FACTS,
    lineup=_struct(homeTeam=LINEUP_SIDE, awayTeam=LINEUP_SIDE),
    stats=_struct(Periods=T.MapType(S, _struct(stats=_arr(STAT_CATEGORY)))),
    shotmap=_struct(shots=_arr(SHOT)),
    playerStats=T.MapType(S, PLAYER_STAT_ENTRY),
    h2h=H2H,
)

SEO = _struct(eventJSONLD=_struct(
    latitude=S, longitude=S,
    location=_struct(name=S, latitude=S, longitude=S, address=_struct(addressLocality=S)),
))

DOCUMENT_SCHEMA = _struct(general=GENERAL, header=HEADER, content=CONTENT, seo=SEO)

# Only what is needed to decide which landed copy of a match is current.
GENERAL_ID_SCHEMA = _struct(general=_struct(matchId=S))

FIXTURE_ENTRY = _struct(id=S, round=S, roundName=S, home=TEAM_REF, away=TEAM_REF,
                        status=_struct(utcTime=S, started=B, finished=B, cancelled=B, scoreStr=S))
FIXTURE_PAYLOAD_SCHEMA = _struct(fixtures=_struct(allMatches=_arr(FIXTURE_ENTRY)))
