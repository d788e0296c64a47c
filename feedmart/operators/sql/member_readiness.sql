WITH mem AS (SELECT DISTINCT * FROM faction_members),
done AS (
  SELECT faction_id, slots_user_id AS member_id, id, difficulty, slots_crime_pass_rate AS rate,
         date_diff('day', CAST(executed_at AS DATE), CAST(server_timestamp AS DATE)) AS age
  FROM crime_slots WHERE status = 'Successful' AND slots_user_id IS NOT NULL
), recent AS (
  SELECT faction_id, member_id,
         count(DISTINCT CASE WHEN age <= 30 THEN id END) AS ocs_30d,
         count(DISTINCT CASE WHEN age <= 7 THEN id END) AS ocs_7d
  FROM done GROUP BY ALL
), bd AS (
  SELECT faction_id, member_id, difficulty, max(rate) AS rate FROM done GROUP BY ALL
), top AS (
  SELECT b.faction_id, b.member_id, b.difficulty AS d, b.rate AS p
  FROM bd b
  WHERE b.difficulty = (SELECT max(difficulty) FROM bd x WHERE x.faction_id = b.faction_id AND x.member_id = b.member_id)
), piv AS (
  SELECT faction_id, member_id, max(CASE WHEN difficulty = 1 THEN rate END) AS d1, max(CASE WHEN difficulty = 2 THEN rate END) AS d2, max(CASE WHEN difficulty = 3 THEN rate END) AS d3, max(CASE WHEN difficulty = 4 THEN rate END) AS d4, max(CASE WHEN difficulty = 5 THEN rate END) AS d5, max(CASE WHEN difficulty = 6 THEN rate END) AS d6, max(CASE WHEN difficulty = 7 THEN rate END) AS d7, max(CASE WHEN difficulty = 8 THEN rate END) AS d8, max(CASE WHEN difficulty = 9 THEN rate END) AS d9, max(CASE WHEN difficulty = 10 THEN rate END) AS d10 FROM bd GROUP BY ALL
)
SELECT m.faction_id, m.id AS member_id, m.name, m.level, m.days_in_faction, m.position,
       date_diff('day', CAST(m.last_action_timestamp AS DATE), CAST(m.server_timestamp AS DATE)) AS days_inactive, m.is_in_oc AS in_oc,
       coalesce(r.ocs_30d, 0) AS ocs_30d, coalesce(r.ocs_7d, 0) AS ocs_7d,
       CASE WHEN t.d IS NULL THEN 1 WHEN t.p >= 80 THEN greatest(t.d, 1) ELSE greatest(t.d - 1, 1) END AS recommended_difficulty,
       'https://example.test/profiles?id=' || CAST(m.id AS VARCHAR) AS profile_url,
       p.d1,
       p.d2,
       p.d3,
       p.d4,
       p.d5,
       p.d6,
       p.d7,
       p.d8,
       p.d9,
       p.d10
FROM mem m
LEFT JOIN recent r ON r.faction_id = m.faction_id AND r.member_id = m.id
LEFT JOIN top t ON t.faction_id = m.faction_id AND t.member_id = m.id
LEFT JOIN piv p ON p.faction_id = m.faction_id AND p.member_id = m.id
