WITH r AS (SELECT DISTINCT faction_id, id FROM faction_members),
gone AS (
  SELECT c.faction_id, c.slots_user_id AS member_id, c.id, c.status, c.slots_user_joined_at
  FROM crime_slots c
  WHERE c.slots_user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.faction_id = c.faction_id AND r.id = c.slots_user_id)
)
SELECT faction_id, member_id, count(DISTINCT id) AS crimes,
       count(DISTINCT CASE WHEN status = 'Successful' THEN id END) AS successful,
       max(slots_user_joined_at) AS last_joined_at,
       EXISTS (SELECT 1 FROM r WHERE r.id = g.member_id AND r.faction_id <> g.faction_id) AS listed_elsewhere
FROM gone g GROUP BY faction_id, member_id
