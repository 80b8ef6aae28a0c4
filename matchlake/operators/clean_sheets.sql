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
eligible_matches AS (
    SELECT * FROM m
    WHERE match_status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL
      AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND kickoff IS NOT NULL
),
sides AS (
    SELECT home_team_id AS team_id, match_id, away_team_id AS opponent_id, kickoff, season, league_id,
           TRUE AS is_home, home_score AS goals_for, away_score AS goals_against FROM eligible_matches
    UNION ALL
    SELECT away_team_id, match_id, home_team_id, kickoff, season, league_id,
           FALSE, away_score, home_score FROM eligible_matches
),
tmr AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 'win' WHEN goals_for = goals_against THEN 'draw'
                   ELSE 'loss' END AS result,
              CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
    FROM sides
)
SELECT team_id, season, count(*) AS matches, count(*) FILTER (WHERE goals_against = 0) AS clean_sheets,
       count(*) FILTER (WHERE goals_for = 0) AS failed_to_score,
       count(*) FILTER (WHERE goals_against = 0) / count(*) AS clean_sheet_rate
FROM tmr GROUP BY team_id, season
