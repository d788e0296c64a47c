WITH refs AS (
  SELECT 'crime_slots' AS source_table, 'faction_id' AS source_column, 'faction_profiles' AS target_table, faction_id AS ref,
         faction_id IN (SELECT id FROM faction_profiles) AS found FROM crime_slots
  UNION ALL SELECT 'faction_members', 'faction_id', 'faction_profiles', faction_id, faction_id IN (SELECT id FROM faction_profiles) FROM faction_members
  UNION ALL SELECT 'faction_funds', 'faction_id', 'faction_profiles', faction_id, faction_id IN (SELECT id FROM faction_profiles) FROM faction_funds
  UNION ALL SELECT 'crime_slots', 'slots_user_id', 'faction_members', slots_user_id,
    EXISTS (SELECT 1 FROM faction_members m WHERE m.faction_id = c.faction_id AND m.id = c.slots_user_id) FROM crime_slots c
  UNION ALL SELECT 'crime_slots', 'rewards_payout_paid_by', 'faction_members', rewards_payout_paid_by,
    EXISTS (SELECT 1 FROM faction_members m WHERE m.faction_id = c.faction_id AND m.id = c.rewards_payout_paid_by) FROM crime_slots c
  UNION ALL SELECT 'faction_profiles', 'leader_id', 'faction_members', leader_id,
    EXISTS (SELECT 1 FROM faction_members m WHERE m.faction_id = p.id AND m.id = p.leader_id) FROM faction_profiles p
  UNION ALL SELECT 'faction_profiles', 'co_leader_id', 'faction_members', co_leader_id,
    EXISTS (SELECT 1 FROM faction_members m WHERE m.faction_id = p.id AND m.id = p.co_leader_id) FROM faction_profiles p
  UNION ALL SELECT 'crime_slots', 'slots_item_requirement_id', 'item_catalog', slots_item_requirement_id,
    slots_item_requirement_id IN (SELECT id FROM item_catalog) FROM crime_slots
  UNION ALL SELECT 'crime_slots', 'rewards_items_id', 'item_catalog', rewards_items_id, rewards_items_id IN (SELECT id FROM item_catalog) FROM crime_slots)
SELECT source_table, source_column, target_table, count(*) FILTER (ref <> 0) AS rows_checked,
       count(*) FILTER (ref <> 0 AND NOT found) AS orphan_rows, count(DISTINCT ref) FILTER (ref <> 0 AND NOT found) AS orphan_ids,
       100.0 * count(*) FILTER (ref <> 0 AND NOT found) / nullif(count(*) FILTER (ref <> 0), 0) AS orphan_pct
FROM refs GROUP BY ALL
