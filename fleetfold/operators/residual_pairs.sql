WITH n AS ({{part_normalized_settings}}),
cp AS ({{common_pairs}})
SELECT n.sheet_id, n.host_pos, n.host, n.field_pos, n.value FROM n
WHERE n.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cp WHERE cp.sheet_id = n.sheet_id AND cp.field_pos = n.field_pos AND cp.value = n.value)
