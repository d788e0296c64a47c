WITH r AS (
  SELECT faction_id, slots_user_id AS member_id, CAST(date_trunc('month', CAST(executed_at AS DATE)) AS DATE) AS month,
         id, status, difficulty, slots_position, slots_crime_pass_rate AS rate
  FROM crime_slots
  WHERE slots_user_id IS NOT NULL AND executed_at IS NOT NULL AND status IN ('Successful', 'Failure')
), a AS (
  SELECT faction_id, member_id, month, count(DISTINCT id) AS crimes,
         count(DISTINCT CASE WHEN status = 'Successful' THEN id END) AS successes,
         max(CASE WHEN status = 'Successful' THEN difficulty END) AS best_success_difficulty
  FROM r GROUP BY ALL
), p AS (
  SELECT faction_id, member_id, month, avg(rate) AS avg_pass_rate
  FROM (SELECT DISTINCT faction_id, member_id, month, id, slots_position, rate FROM r) GROUP BY ALL
)
SELECT a.faction_id, a.member_id, a.month, a.crimes, a.successes, p.avg_pass_rate, a.best_success_difficulty,
       EXISTS (SELECT 1 FROM faction_members m WHERE m.faction_id = a.faction_id AND m.id = a.member_id) AS on_roster
FROM a JOIN p ON p.faction_id = a.faction_id AND p.member_id = a.member_id AND p.month = a.month
