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
squads AS (
    SELECT match_id, 'home' AS side, 'starter' AS role, json_extract(j, '$.content.lineup.homeTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.homeTeam.starters'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.homeTeam.starters') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'home' AS side, 'sub' AS role, json_extract(j, '$.content.lineup.homeTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.homeTeam.subs'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.homeTeam.subs') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'home' AS side, 'unavailable' AS role, json_extract(j, '$.content.lineup.homeTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.homeTeam.unavailable'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.homeTeam.unavailable') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'away' AS side, 'starter' AS role, json_extract(j, '$.content.lineup.awayTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.awayTeam.starters'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.awayTeam.starters') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'away' AS side, 'sub' AS role, json_extract(j, '$.content.lineup.awayTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.awayTeam.subs'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.awayTeam.subs') = 'ARRAY'
    UNION ALL
    SELECT match_id, 'away' AS side, 'unavailable' AS role, json_extract(j, '$.content.lineup.awayTeam') AS t, unnest(from_json(json_extract(j, '$.content.lineup.awayTeam.unavailable'), '["JSON"]')) AS p FROM cur WHERE json_type(j, '$.content.lineup.awayTeam.unavailable') = 'ARRAY'
),
rows AS (
    SELECT s.match_id, CASE WHEN json_type(p, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.id' AS BIGINT) WHEN json_type(p, '$.id') = 'VARCHAR' AND regexp_full_match(p->>'$.id', '-?[0-9]+') THEN TRY_CAST(p->>'$.id' AS BIGINT) END AS player_id, p->>'$.unavailability.type' AS unavailability_type,
           p->>'$.unavailability.expectedReturn' AS expected_return,
           TRY_CAST(c.j->>'$.general.matchTimeUTCDate' AS TIMESTAMPTZ) AS kickoff
    FROM squads s JOIN cur c USING (match_id) WHERE s.role = 'unavailable'
)
SELECT player_id, unavailability_type, count(*) AS entries, min(kickoff) AS first_seen, max(kickoff) AS last_seen,
       arg_max(expected_return, struct_pack(k := kickoff, m := match_id, e := expected_return)) AS latest_expected_return
FROM rows WHERE player_id IS NOT NULL GROUP BY player_id, unavailability_type
