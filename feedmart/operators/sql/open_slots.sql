WITH oc AS (
  SELECT * FROM crime_slots WHERE status IN ('Recruiting', 'Planning')
), s AS (
  SELECT DISTINCT faction_id, id, slots_position, slots_user_id, slots_item_requirement_id, slots_success_chance, slots_crime_pass_rate
  FROM oc WHERE slots_position IS NOT NULL
), g AS (
  SELECT faction_id, id, count(*) AS slots, count(*) FILTER (WHERE slots_user_id IS NULL) AS vacant,
         list_sort(list(slots_position) FILTER (WHERE slots_user_id IS NULL)) AS vacant_positions
  FROM s GROUP BY ALL
), i AS (
  SELECT faction_id, id, min(name) AS name, max(difficulty) AS difficulty, min(status) AS status, max(ready_at) AS ready_at
  FROM oc GROUP BY ALL
)
SELECT g.faction_id, g.id, i.name, i.difficulty, i.status, i.ready_at, g.slots, g.vacant, g.vacant_positions
FROM g JOIN i ON i.faction_id = g.faction_id AND i.id = g.id WHERE g.vacant > 0
