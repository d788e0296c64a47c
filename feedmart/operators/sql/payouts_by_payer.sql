WITH c AS (
  SELECT DISTINCT faction_id, id, rewards_money AS m, rewards_payout_type AS t, rewards_payout_percentage AS p,
         rewards_payout_paid_by AS paid_by, rewards_payout_paid_at AS paid_at
  FROM crime_slots
  WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_payout_paid_by IS NOT NULL
)
SELECT faction_id, paid_by, CAST(date_trunc('month', CAST(paid_at AS DATE)) AS DATE) AS month,
       count(DISTINCT id) AS crimes, CAST(sum(m) AS BIGINT) AS money,
       CAST(sum(CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (CAST(p AS DOUBLE) / 100)) ELSE CAST(m AS DOUBLE) END) AS BIGINT) AS participant_money,
       CAST(sum(CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (1 - CAST(p AS DOUBLE) / 100)) ELSE 0 END) AS BIGINT) AS faction_money
FROM c GROUP BY ALL
