-- For each slot of a target's vector: the monitor, and its age in minutes before the newest slot.
SELECT target_id, self_pos, slot::INTEGER AS slot, (slot % 5)::INTEGER AS pos, (2 - slot // 5)::INTEGER AS age,
       neighbours[slot % 5 + 1] AS monitor_id
FROM (SELECT *, unnest(range(15)) AS slot FROM usable_targets)
