WITH paid AS (
  SELECT * FROM crime_slots
  WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0
), c AS (
  SELECT DISTINCT faction_id, id, rewards_money AS m, rewards_payout_type AS t, rewards_payout_percentage AS p,
         CAST(date_trunc('month', CAST(rewards_payout_paid_at AS DATE)) AS DATE) AS month
  FROM paid
), s AS (
  SELECT faction_id, id, month,
         sum(CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (CAST(p AS DOUBLE) / 100)) ELSE CAST(m AS DOUBLE) END) AS share
  FROM c GROUP BY ALL
), mem AS (
  SELECT DISTINCT faction_id, id, slots_user_id AS member_id FROM paid WHERE slots_user_id IS NOT NULL
), crew AS (
  SELECT faction_id, id, count(*) AS crew FROM mem GROUP BY ALL
)
SELECT mem.faction_id, mem.member_id, s.month, count(DISTINCT mem.id) AS crimes, sum(s.share / crew.crew) AS est_income
FROM mem JOIN crew USING (faction_id, id) JOIN s USING (faction_id, id)
GROUP BY mem.faction_id, mem.member_id, s.month
