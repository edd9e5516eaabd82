-- Finished fixture scores against scores carried by player history.
SELECT f.fixture_id, f.team_h_score, f.team_a_score, count(h.fixture_id) AS elements,
       count(h.fixture_id) FILTER (WHERE NOT (COALESCE(h.team_h_score = f.team_h_score, FALSE)
                                              AND COALESCE(h.team_a_score = f.team_a_score, FALSE))) AS mismatched
FROM fixtures f LEFT JOIN stg_player_history h ON h.fixture_id = f.fixture_id
WHERE f.finished
GROUP BY f.fixture_id, f.team_h_score, f.team_a_score
