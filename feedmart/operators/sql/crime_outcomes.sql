WITH g AS (
  SELECT faction_id, name, difficulty, count(DISTINCT id) AS crimes,
         count(DISTINCT CASE WHEN status = 'Successful' THEN id END) AS successful,
         count(DISTINCT CASE WHEN status = 'Failure' THEN id END) AS failed,
         count(DISTINCT CASE WHEN status = 'Expired' THEN id END) AS expired,
         count(DISTINCT CASE WHEN status IN ('Recruiting', 'Planning') THEN id END) AS open_crimes
  FROM crime_slots GROUP BY ALL
)
SELECT *, CASE WHEN successful + failed > 0 THEN successful / (successful + failed) END AS success_rate FROM g
