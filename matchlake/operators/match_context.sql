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
card_maps AS (
    SELECT match_id, 'home' AS side, from_json(json_extract(j, '$.header.events.homeTeamRedCards'), '"MAP(VARCHAR, JSON)"') AS m
    FROM cur WHERE json_type(j, '$.header.events.homeTeamRedCards') = 'OBJECT'
    UNION ALL
    SELECT match_id, 'away', from_json(json_extract(j, '$.header.events.awayTeamRedCards'), '"MAP(VARCHAR, JSON)"')
    FROM cur WHERE json_type(j, '$.header.events.awayTeamRedCards') = 'OBJECT'
),
card_lists AS (SELECT match_id, side, unnest(map_entries(m)) AS e FROM card_maps),
cards AS (
    SELECT match_id, side, e.key AS player_key, unnest(from_json(e.value, '["JSON"]')) AS c
    FROM card_lists WHERE json_type(e.value) = 'ARRAY'
),
red_counts AS (
    SELECT match_id, count(*) FILTER (WHERE side = 'home') AS home_red, count(*) FILTER (WHERE side = 'away') AS away_red
    FROM cards GROUP BY match_id
),
context AS (
    SELECT c.match_id, j->>'$.content.matchFacts.infoBox.Referee.text' AS referee_name,
           j->>'$.content.matchFacts.infoBox.Referee.country' AS referee_country,
           CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Tournament.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Tournament.id' AS BIGINT) WHEN json_type(j, '$.content.matchFacts.infoBox.Tournament.id') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Tournament.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Tournament.id' AS BIGINT) END AS tournament_id,
           j->>'$.content.matchFacts.infoBox.Tournament.roundName' AS tournament_round,
           CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'OBJECT' THEN CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance.number') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance.number', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance.number' AS INTEGER) END ELSE CASE WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) WHEN json_type(j, '$.content.matchFacts.infoBox.Attendance') = 'VARCHAR' AND regexp_full_match(j->>'$.content.matchFacts.infoBox.Attendance', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.matchFacts.infoBox.Attendance' AS INTEGER) END END AS attendance,
           CASE WHEN json_type(j, '$.content.lineup.homeTeam.coach.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.lineup.homeTeam.coach.id' AS BIGINT) WHEN json_type(j, '$.content.lineup.homeTeam.coach.id') = 'VARCHAR' AND regexp_full_match(j->>'$.content.lineup.homeTeam.coach.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.lineup.homeTeam.coach.id' AS BIGINT) END AS home_coach_id,
           j->>'$.content.lineup.homeTeam.coach.name' AS home_coach_name,
           CASE WHEN json_type(j, '$.content.lineup.awayTeam.coach.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.content.lineup.awayTeam.coach.id' AS BIGINT) WHEN json_type(j, '$.content.lineup.awayTeam.coach.id') = 'VARCHAR' AND regexp_full_match(j->>'$.content.lineup.awayTeam.coach.id', '-?[0-9]+') THEN TRY_CAST(j->>'$.content.lineup.awayTeam.coach.id' AS BIGINT) END AS away_coach_id,
           j->>'$.content.lineup.awayTeam.coach.name' AS away_coach_name,
           CAST(coalesce(r.home_red, 0) AS INTEGER) AS home_red_cards,
           CAST(coalesce(r.away_red, 0) AS INTEGER) AS away_red_cards
    FROM cur c LEFT JOIN red_counts r USING (match_id)
)
SELECT * FROM context
