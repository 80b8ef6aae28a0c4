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
rows AS (
    SELECT match_id, TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS kickoff, CASE WHEN json_type(j, '$.general.homeTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) WHEN json_type(j, '$.general.homeTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.homeTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.homeTeam.id' AS INTEGER) END AS team_id,
           j->>'$.general.homeTeam.name' AS team_name, j->>'$.general.countryCode' AS country_code,
           CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Stadium') = 'OBJECT' THEN j->>'$.content.matchFacts.infoBox.Stadium.name' ELSE j->>'$.content.matchFacts.infoBox.Stadium' END AS stadium_name, 'home' AS side
    FROM cur
    UNION ALL
    SELECT match_id, TRY_CAST(j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ), CASE WHEN json_type(j, '$.general.awayTeam.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) WHEN json_type(j, '$.general.awayTeam.id') = 'VARCHAR' AND regexp_full_match(j->>'$.general.awayTeam.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.general.awayTeam.id' AS INTEGER) END,
           j->>'$.general.awayTeam.name', j->>'$.general.countryCode', NULL, 'away'
    FROM cur
)
SELECT team_id,
       arg_max(team_name, struct_pack(k := kickoff, m := match_id, n := team_name, c := country_code)) AS team_name,
       arg_max(country_code, struct_pack(k := kickoff, m := match_id, n := team_name, c := country_code)) AS country_code,
       arg_max(stadium_name, struct_pack(k := kickoff, m := match_id, s := stadium_name))
           FILTER (WHERE side = 'home' AND stadium_name IS NOT NULL) AS home_stadium,
       min(kickoff) AS first_seen, max(kickoff) AS last_seen, count(*) AS matches,
       count(*) FILTER (WHERE side = 'home') AS home_matches
FROM rows WHERE team_id IS NOT NULL GROUP BY team_id
