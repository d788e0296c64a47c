WITH polls AS (SELECT faction_id, server_timestamp AS polled, max(money) AS money FROM faction_funds GROUP BY ALL),
spans AS (
  SELECT faction_id, lag(polled) OVER w AS from_at, polled AS to_at, lag(money) OVER w AS money_before, money AS money_after
  FROM polls WINDOW w AS (PARTITION BY faction_id ORDER BY polled)),
payouts AS (
  SELECT DISTINCT faction_id, id, rewards_money AS m, rewards_payout_type AS t, rewards_payout_percentage AS p,
         rewards_payout_paid_at AS paid_at
  FROM crime_slots WHERE status = 'Successful' AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0),
shares AS (
  SELECT *, CASE WHEN t = 'balance' THEN round(CAST(m AS DOUBLE) * (1 - CAST(p AS DOUBLE) / 100)) ELSE 0 END AS share FROM payouts)
SELECT s.faction_id, from_at, to_at, money_before, money_after, money_after - money_before AS money_change,
       count(DISTINCT x.id) AS crimes_paid, CAST(coalesce(sum(share), 0) AS BIGINT) AS crime_income,
       money_after - money_before - CAST(coalesce(sum(share), 0) AS BIGINT) AS unexplained
FROM spans s LEFT JOIN shares x ON x.faction_id = s.faction_id AND x.paid_at > from_at AND x.paid_at <= to_at
WHERE from_at IS NOT NULL
GROUP BY s.faction_id, from_at, to_at, money_before, money_after
