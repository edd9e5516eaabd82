-- Player matches whose points differ between fetches.
SELECT player_id, fixture_id, count(DISTINCT total_points) AS versions, min(total_points) AS min_points,
       max(total_points) AS max_points, count(*) AS fetches
FROM history_elements_all
WHERE player_id IS NOT NULL AND fixture_id IS NOT NULL
GROUP BY player_id, fixture_id
HAVING count(DISTINCT total_points) >= 2
