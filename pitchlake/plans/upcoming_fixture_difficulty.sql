-- Opponent strength over each team's next five fixtures after the league snapshot's load time.
WITH sides AS (
    SELECT fixture_id, kickoff_time, finished, team_h AS team_id, team_a AS opp, TRUE AS home FROM fixtures
    UNION ALL SELECT fixture_id, kickoff_time, finished, team_a, team_h, FALSE FROM fixtures
),
ahead AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff_time, fixture_id) AS n
    FROM sides
    WHERE NOT COALESCE(finished, FALSE) AND kickoff_time > (SELECT max(ingestion_timestamp) FROM teams)
),
rated AS (
    SELECT a.team_id,
           CASE WHEN a.home THEN o.strength_defence_away ELSE o.strength_defence_home END AS d,
           CASE WHEN a.home THEN o.strength_attack_away ELSE o.strength_attack_home END AS k
    FROM ahead a LEFT JOIN teams o ON a.opp = o.team_id
    WHERE a.n <= 5
)
SELECT t.team_id, count(r.team_id) AS fixtures, avg(r.d) AS avg_opponent_defence, avg(r.k) AS avg_opponent_attack
FROM teams t LEFT JOIN rated r ON t.team_id = r.team_id
GROUP BY t.team_id
