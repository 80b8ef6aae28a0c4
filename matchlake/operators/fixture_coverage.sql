WITH fixture_elements AS (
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
eligible AS (
    SELECT source_file, loaded_at, body,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.general') = 'OBJECT'
                THEN CASE WHEN json_type(j, '$.general.matchId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) WHEN json_type(j, '$.general.matchId') = 'VARCHAR' AND regexp_full_match(j->>'$.general.matchId', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.matchId' AS BIGINT) END END AS match_id
    FROM (SELECT source_file, loaded_at, body, CASE WHEN json_valid(body) THEN body END AS j
          FROM match_documents)
),
landed_ids AS (SELECT DISTINCT match_id FROM eligible WHERE match_id IS NOT NULL)
SELECT f.league_id, f.season, count(*) AS fixtures, count(*) FILTER (WHERE f.finished) AS finished,
       count(*) FILTER (WHERE f.finished AND l.match_id IS NOT NULL) AS landed,
       CASE WHEN count(*) FILTER (WHERE f.finished) > 0
            THEN count(*) FILTER (WHERE f.finished AND l.match_id IS NOT NULL) / count(*) FILTER (WHERE f.finished)
       END AS coverage
FROM league_fixtures f LEFT JOIN landed_ids l ON l.match_id = f.fixture_id
GROUP BY f.league_id, f.season
