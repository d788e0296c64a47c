SELECT c.faction_id, c.id AS crime_id, c.name AS crime_name, c.difficulty, c.status,
       c.created_at AS started_at, c.planning_at AS planning_started, c.ready_at, c.executed_at,
       c.expired_at AS expires_at, c.slots_position AS position, coalesce(m.name, 'Empty') AS member_name,
       c.slots_user_id AS member_id, c.slots_user_joined_at AS member_joined_at,
       c.slots_user_progress AS member_progress, c.slots_success_chance AS success_chance,
       c.slots_crime_pass_rate AS pass_rate, coalesce(i.name, 'None') AS required_item,
       c.slots_item_requirement_id AS required_item_id,
       c.slots_item_requirement_is_reusable AS item_is_reusable,
       c.slots_item_requirement_is_available AS item_is_available,
       c.rewards_money AS money_reward, c.rewards_respect AS respect_reward,
       c.rewards_items_id AS reward_item_id, c.rewards_items_quantity AS reward_item_quantity,
       c.rewards_payout_type AS payout_type, c.rewards_payout_percentage AS payout_percentage,
       c.rewards_payout_paid_by AS paid_by_id, c.rewards_payout_paid_at AS paid_at,
       'https://example.test/profiles?id=' || CAST(c.slots_user_id AS VARCHAR) AS member_profile
FROM crime_slots c
LEFT JOIN faction_members m ON m.faction_id = c.faction_id AND m.id = c.slots_user_id
LEFT JOIN item_catalog i ON i.id = c.slots_item_requirement_id
