WITH worklist AS (
    SELECT team_id, season,
           trim(arg_min(team_name, config_path), ' 	
') AS team_name,
           arg_min(league_id, config_path) AS league_id,
           replace(season, '/', '_') AS season_folder
    FROM (SELECT config_path, team_id, team_name, league_id, unnest(seasons) AS season FROM team_configs)
    WHERE season IS NOT NULL
    GROUP BY team_id, season
),
fixture_elements AS (
    SELECT p.league_id, p.season, p.fetched_at, unnest(from_json(json_extract(j, '$.fixtures.allMatches'), '["JSON"]')) AS f
    FROM (SELECT league_id, season, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j
          FROM fixture_payloads) p
    WHERE json_type(j, '$.fixtures.allMatches') = 'ARRAY'
),
fixture_rows AS (
    SELECT CASE WHEN json_type(f, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.id' AS BIGINT) WHEN json_type(f, '$.id') = 'VARCHAR' AND regexp_full_match(f->>'$.id', '-?[0-9]+') THEN TRY_CAST(f->>'$.id' AS BIGINT) END AS fixture_id, league_id, season, fetched_at,
           CASE WHEN json_type(f, '$.home.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.home.id' AS BIGINT) WHEN json_type(f, '$.home.id') = 'VARCHAR' AND regexp_full_match(f->>'$.home.id', '-?[0-9]+') THEN TRY_CAST(f->>'$.home.id' AS BIGINT) END AS home_team_id, CASE WHEN json_type(f, '$.away.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(f->>'$.away.id' AS BIGINT) WHEN json_type(f, '$.away.id') = 'VARCHAR' AND regexp_full_match(f->>'$.away.id', '-?[0-9]+') THEN TRY_CAST(f->>'$.away.id' AS BIGINT) END AS away_team_id,
           CASE WHEN json_type(f, '$.home.name') = 'VARCHAR' THEN f->>'$.home.name' END AS home_team_name,
           CASE WHEN json_type(f, '$.away.name') = 'VARCHAR' THEN f->>'$.away.name' END AS away_team_name,
           TRY_CAST(f->>'$.status.utcTime' AS TIMESTAMPTZ) AS kickoff,
           coalesce(json_type(f, '$.status.finished') = 'BOOLEAN' AND (f->>'$.status.finished') = 'true', FALSE) AS finished,
           coalesce(json_type(f, '$.status.cancelled') = 'BOOLEAN' AND (f->>'$.status.cancelled') = 'true', FALSE) AS cancelled,
           CASE WHEN json_type(f, '$.status.scoreStr') = 'VARCHAR' THEN f->>'$.status.scoreStr' END AS score_str
    FROM fixture_elements WHERE json_type(f) = 'OBJECT'
),
league_fixtures AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, league_id DESC,
                                     season DESC, home_team_id DESC, away_team_id DESC) AS rn
        FROM fixture_rows WHERE fixture_id IS NOT NULL) WHERE rn = 1
),
fixture_sides AS (
    SELECT home_team_id AS team_id, fixture_id, league_id, season, 'home' AS side, away_team_id AS opponent_id,
           kickoff, finished FROM league_fixtures
    UNION ALL
    SELECT away_team_id, fixture_id, league_id, season, 'away', home_team_id, kickoff, finished
    FROM league_fixtures WHERE home_team_id IS DISTINCT FROM away_team_id
),
team_fixtures AS (
    SELECT s.team_id, s.season, s.fixture_id, s.side, s.opponent_id, s.kickoff, s.finished
    FROM fixture_sides s JOIN worklist w ON s.team_id = w.team_id AND s.season = w.season AND s.league_id = w.league_id
)
SELECT team_id, season, fixture_id AS match_id, kickoff FROM team_fixtures WHERE finished
