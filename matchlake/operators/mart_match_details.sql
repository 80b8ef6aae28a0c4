-- Audit columns carry the run timestamp: the newest landing time.
SELECT q.*, (SELECT max(loaded_at) FROM match_documents) AS inserted_at, (SELECT max(loaded_at) FROM match_documents) AS updated_at
FROM (
WITH eligible AS (
    SELECT source_file, loaded_at, body,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.general') = 'OBJECT'
                THEN CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END END AS match_id
    FROM (SELECT source_file, loaded_at, body, CASE WHEN json_valid(body) THEN body END AS j
          FROM match_documents)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id
                                 ORDER BY loaded_at DESC, source_file DESC, body DESC) AS rn,
           count(*) OVER (PARTITION BY match_id) AS n_rows
    FROM eligible WHERE match_id IS NOT NULL
),
file_counts AS (
    SELECT match_id, count(DISTINCT source_file) AS n_files FROM eligible WHERE match_id IS NOT NULL GROUP BY match_id
),
cur AS (
    SELECT r.match_id, r.source_file, r.loaded_at, r.body, r.n_rows, f.n_files, r.body AS j
    FROM ranked r JOIN file_counts f USING (match_id) WHERE r.rn = 1
),
m AS (
    SELECT match_id,
           TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS kickoff,
           CASE WHEN json_type(j, '$.general.parentLeagueSeason') = 'VARCHAR'
                THEN j->>'$.general.parentLeagueSeason' END AS season,
           CASE WHEN json_type(j, '$.general.leagueId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) WHEN json_type(j, '$.general.leagueId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.leagueId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.leagueId' AS INTEGER) END AS league_id,
           CASE WHEN json_type(j, '$.general.homeTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) WHEN json_type(j, '$.general.homeTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.homeTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) END AS home_team_id,
           CASE WHEN json_type(j, '$.general.awayTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) WHEN json_type(j, '$.general.awayTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.awayTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) END AS away_team_id,
           CASE WHEN json_type(j, '$.header.teams[0].score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.header.teams[0].score' AS INTEGER) WHEN json_type(j, '$.header.teams[0].score') = 'VARCHAR' AND regexp_full_match(j->>'$.header.teams[0].score', '-?[0-9]+') THEN TRY_CAST(j->>'$.header.teams[0].score' AS INTEGER) END AS home_score,
           CASE WHEN json_type(j, '$.header.teams[1].score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.header.teams[1].score' AS INTEGER) WHEN json_type(j, '$.header.teams[1].score') = 'VARCHAR' AND regexp_full_match(j->>'$.header.teams[1].score', '-?[0-9]+') THEN TRY_CAST(j->>'$.header.teams[1].score' AS INTEGER) END AS away_score,
           CASE WHEN json_type(j, '$.content.lineup.homeTeam.formation') = 'VARCHAR'
                THEN j->>'$.content.lineup.homeTeam.formation' END AS home_formation,
           CASE WHEN json_type(j, '$.content.lineup.awayTeam.formation') = 'VARCHAR'
                THEN j->>'$.content.lineup.awayTeam.formation' END AS away_formation,
           CASE WHEN coalesce(json_type(j, '$.header.status.finished') = 'BOOLEAN' AND (j->>'$.header.status.finished') = 'true', FALSE) THEN 'finished' WHEN coalesce(json_type(j, '$.header.status.started') = 'BOOLEAN' AND (j->>'$.header.status.started') = 'true', FALSE) THEN 'started' WHEN coalesce(json_type(j, '$.header.status.cancelled') = 'BOOLEAN' AND (j->>'$.header.status.cancelled') = 'true', FALSE) THEN 'cancelled' ELSE 'scheduled' END AS match_status
    FROM cur
),
leagues AS (
    SELECT league_id, league_name, parent_league_name FROM (
        SELECT m.league_id, c.j->>'$.general.leagueName' AS league_name,
               c.j->>'$.general.parentLeagueName' AS parent_league_name,
               row_number() OVER (PARTITION BY m.league_id ORDER BY m.kickoff DESC NULLS LAST, m.match_id DESC) AS rn
        FROM cur c JOIN m USING (match_id) WHERE m.league_id IS NOT NULL) WHERE rn = 1
),
details AS (
    SELECT m.match_id, c.j->>'$.general.matchName' AS match_name,
           CASE WHEN json_type(c.j, '$.general.matchRound') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(c.j->>'$.general.matchRound' AS INTEGER) WHEN json_type(c.j, '$.general.matchRound') = 'VARCHAR' AND regexp_full_match(c.j->>'$.general.matchRound', '-?[0-9]+') THEN TRY_CAST(c.j->>'$.general.matchRound' AS INTEGER) END AS match_round, m.kickoff AS match_datetime,
           m.league_id, l.league_name, l.parent_league_name, m.home_team_id,
           c.j->>'$.general.homeTeam.name' AS home_team_name, m.away_team_id,
           c.j->>'$.general.awayTeam.name' AS away_team_name, m.home_score, m.away_score,
           CASE WHEN m.home_score > m.away_score THEN 'home_win' WHEN m.home_score < m.away_score THEN 'away_win'
                WHEN m.home_score = m.away_score THEN 'draw' END AS result,
           m.home_formation, m.away_formation, s.stadium_name, s.stadium_city, m.match_status
    FROM m JOIN cur c USING (match_id)
    JOIN (SELECT match_id, CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN j->>'$.content.matchFacts.infoBox.Stadium.name' ELSE j->>'$.content.matchFacts.infoBox.Stadium' END AS stadium_name,
           coalesce(j->>'$.seo.eventJSONLD.location.address.addressLocality',
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN j->>'$.content.matchFacts.infoBox.Stadium.city' END) AS stadium_city,
           CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance.number', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) END ELSE CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) END END AS stadium_capacity,
           coalesce(CASE WHEN json_type(j, '$.seo.eventJSONLD.location.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.latitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.location.latitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.latitude' AS DOUBLE) END, CASE WHEN json_type(j, '$.seo.eventJSONLD.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.latitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.latitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.latitude' AS DOUBLE) END,
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.lat' AS DOUBLE) WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.lat') = 'VARCHAR' THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.lat' AS DOUBLE) END END) AS stadium_lat,
           coalesce(CASE WHEN json_type(j, '$.seo.eventJSONLD.location.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.longitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.location.longitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.location.longitude' AS DOUBLE) END, CASE WHEN json_type(j, '$.seo.eventJSONLD.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.seo.eventJSONLD.longitude' AS DOUBLE) WHEN json_type(j, '$.seo.eventJSONLD.longitude') = 'VARCHAR' THEN TRY_CAST(j->>'$.seo.eventJSONLD.longitude' AS DOUBLE) END,
                    CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.long') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.long' AS DOUBLE) WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium.long') = 'VARCHAR' THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Stadium.long' AS DOUBLE) END END) AS stadium_lon FROM cur) s USING (match_id)
    LEFT JOIN leagues l ON l.league_id = m.league_id
)
SELECT match_id, match_name, match_round, match_datetime, league_id, league_name, parent_league_name, home_team_id,
       home_team_name, away_team_id, away_team_name, home_score, away_score, result, home_formation, away_formation,
       stadium_name, stadium_city, match_status FROM details
) AS q
