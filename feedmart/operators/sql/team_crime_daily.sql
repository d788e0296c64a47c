WITH c AS (
  SELECT DISTINCT faction_id, id, status, created_at, executed_at, rewards_money, rewards_respect FROM crime_slots
), days AS (
  SELECT faction_id, CAST(created_at AS DATE) AS day FROM c WHERE created_at IS NOT NULL
  UNION SELECT faction_id, CAST(executed_at AS DATE) FROM c WHERE executed_at IS NOT NULL
)
SELECT d.faction_id, d.day,
  (SELECT count(*) FROM c WHERE c.faction_id = d.faction_id AND CAST(c.created_at AS DATE) = d.day) AS started,
  (SELECT count(*) FROM c WHERE c.faction_id = d.faction_id AND CAST(c.executed_at AS DATE) = d.day) AS executed,
  (SELECT count(*) FROM c WHERE c.faction_id = d.faction_id AND CAST(c.executed_at AS DATE) = d.day AND c.status = 'Successful') AS successes,
  (SELECT CAST(coalesce(sum(rewards_money), 0) AS BIGINT) FROM c WHERE c.faction_id = d.faction_id AND CAST(c.executed_at AS DATE) = d.day AND c.status = 'Successful') AS money,
  (SELECT CAST(coalesce(sum(rewards_respect), 0) AS BIGINT) FROM c WHERE c.faction_id = d.faction_id AND CAST(c.executed_at AS DATE) = d.day AND c.status = 'Successful') AS respect
FROM days d
