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
listings AS (
    SELECT match_id, TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS listed_kickoff,
           unnest(from_json(json_extract(j, '$.content.matchFacts.matchesInRound'), '["JSON"]')) AS r
    FROM cur WHERE json_type(j, '$.content.matchFacts.matchesInRound') = 'ARRAY'
),
rows AS (
    SELECT CASE WHEN json_type(r, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.id' AS BIGINT) WHEN json_type(r, '$.id') = 'VARCHAR' AND regexp_full_match(r->>'$.id', '-?[0-9]+') THEN TRY_CAST(r->>'$.id' AS BIGINT) END AS fixture_id, listed_kickoff, match_id AS listed_by_match_id,
           CASE WHEN json_type(r, '$.league.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.league.id' AS BIGINT) WHEN json_type(r, '$.league.id') = 'VARCHAR' AND regexp_full_match(r->>'$.league.id', '-?[0-9]+') THEN TRY_CAST(r->>'$.league.id' AS BIGINT) END AS league_id, r->>'$.roundId' AS round_id,
           TRY_CAST(r->>'$.utcTime' AS TIMESTAMPTZ) AS kickoff, CASE WHEN json_type(r, '$.home.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.home.id' AS BIGINT) WHEN json_type(r, '$.home.id') = 'VARCHAR' AND regexp_full_match(r->>'$.home.id', '-?[0-9]+') THEN TRY_CAST(r->>'$.home.id' AS BIGINT) END AS home_team_id,
           CASE WHEN json_type(r, '$.away.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.away.id' AS BIGINT) WHEN json_type(r, '$.away.id') = 'VARCHAR' AND regexp_full_match(r->>'$.away.id', '-?[0-9]+') THEN TRY_CAST(r->>'$.away.id' AS BIGINT) END AS away_team_id, CASE WHEN json_type(r, '$.homeScore') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.homeScore' AS INTEGER) WHEN json_type(r, '$.homeScore') = 'VARCHAR' AND regexp_full_match(r->>'$.homeScore', '-?[0-9]+') THEN TRY_CAST(r->>'$.homeScore' AS INTEGER) END AS home_score,
           CASE WHEN json_type(r, '$.awayScore') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(r->>'$.awayScore' AS INTEGER) WHEN json_type(r, '$.awayScore') = 'VARCHAR' AND regexp_full_match(r->>'$.awayScore', '-?[0-9]+') THEN TRY_CAST(r->>'$.awayScore' AS INTEGER) END AS away_score
    FROM listings
)
SELECT fixture_id, listed_by_match_id, league_id, round_id, kickoff, home_team_id, away_team_id, home_score, away_score
FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY listed_kickoff DESC NULLS LAST,
                                   listed_by_match_id DESC, league_id DESC NULLS LAST, round_id DESC NULLS LAST,
                                   kickoff DESC NULLS LAST) AS rn
      FROM rows WHERE fixture_id IS NOT NULL) WHERE rn = 1
