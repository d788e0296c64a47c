SELECT DISTINCT c.faction_id, c.difficulty, c.name AS crime_name, c.slots_position AS position,
       i.name AS item_needed, c.slots_item_requirement_is_reusable AS reusable
FROM crime_slots c LEFT JOIN item_catalog i ON i.id = c.slots_item_requirement_id
