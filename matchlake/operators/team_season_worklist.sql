WITH worklist AS (
    SELECT team_id, season,
           trim(arg_min(team_name, config_path), ' 	
') AS team_name,
           arg_min(league_id, config_path) AS league_id,
           replace(season, '/', '_') AS season_folder
    FROM (SELECT config_path, team_id, team_name, league_id, unnest(seasons) AS season FROM team_configs)
    WHERE season IS NOT NULL
    GROUP BY team_id, season
)
SELECT team_id, season, team_name, league_id, season_folder FROM worklist
