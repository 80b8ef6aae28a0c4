-- Audit columns carry the run timestamp: the newest landing time.
SELECT q.*, (SELECT max(loaded_at) FROM match_documents) AS inserted_at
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
)
SELECT match_id, CASE WHEN json_type(t, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(t->>'$.id' AS INTEGER) WHEN json_type(t, '$.id') = 'VARCHAR' AND regexp_full_match(t->>'$.id', '-?[0-9]+') THEN TRY_CAST(t->>'$.id' AS INTEGER) END AS team_id, t->>'$.name' AS team_name, side, role,
       CASE WHEN json_type(p, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.id' AS BIGINT) WHEN json_type(p, '$.id') = 'VARCHAR' AND regexp_full_match(p->>'$.id', '-?[0-9]+') THEN TRY_CAST(p->>'$.id' AS BIGINT) END AS player_id, p->>'$.name' AS player_name, p->>'$.firstName' AS first_name,
       p->>'$.lastName' AS last_name, CASE WHEN json_type(p, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.age' AS INTEGER) WHEN json_type(p, '$.age') = 'VARCHAR' AND regexp_full_match(p->>'$.age', '-?[0-9]+') THEN TRY_CAST(p->>'$.age' AS INTEGER) END AS age, p->>'$.countryName' AS country_name,
       p->>'$.countryCode' AS country_code,
       CASE WHEN role = 'starter' THEN CASE WHEN json_type(p, '$.positionId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.positionId' AS INTEGER) WHEN json_type(p, '$.positionId') = 'VARCHAR' AND regexp_full_match(p->>'$.positionId', '-?[0-9]+') THEN TRY_CAST(p->>'$.positionId' AS INTEGER) END END AS position_id,
       CASE WHEN json_type(p, '$.usualPlayingPositionId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.usualPlayingPositionId' AS INTEGER) WHEN json_type(p, '$.usualPlayingPositionId') = 'VARCHAR' AND regexp_full_match(p->>'$.usualPlayingPositionId', '-?[0-9]+') THEN TRY_CAST(p->>'$.usualPlayingPositionId' AS INTEGER) END AS usual_position_id, p->>'$.shirtNumber' AS shirt_number,
       CASE WHEN role <> 'unavailable' THEN CASE WHEN json_type(p, '$.performance.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(p->>'$.performance.rating' AS DOUBLE) WHEN json_type(p, '$.performance.rating') = 'VARCHAR' THEN TRY_CAST(p->>'$.performance.rating' AS DOUBLE) END END AS rating,
       CASE WHEN role = 'sub' THEN CASE WHEN json_type(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subIn')[1], '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subIn')[1]->>'$.time' AS INTEGER) WHEN json_type(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subIn')[1], '$.time') = 'VARCHAR' AND regexp_full_match(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subIn')[1]->>'$.time', '-?[0-9]+') THEN TRY_CAST(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subIn')[1]->>'$.time' AS INTEGER) END END AS sub_in_time,
       CASE WHEN role = 'starter' THEN CASE WHEN json_type(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subOut')[1], '$.time') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subOut')[1]->>'$.time' AS INTEGER) WHEN json_type(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subOut')[1], '$.time') = 'VARCHAR' AND regexp_full_match(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subOut')[1]->>'$.time', '-?[0-9]+') THEN TRY_CAST(list_filter(from_json(json_extract(p, '$.performance.substitutionEvents'), '["JSON"]'), lambda x: x->>'type' = 'subOut')[1]->>'$.time' AS INTEGER) END END AS sub_out_time,
       CASE WHEN role = 'unavailable' THEN p->>'$.unavailability.type' END AS unavailability_type,
       CASE WHEN role = 'unavailable' THEN p->>'$.unavailability.expectedReturn' END AS expected_return
FROM squads
) AS q
