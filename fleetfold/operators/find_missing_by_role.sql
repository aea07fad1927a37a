WITH f AS ({{matrix_fields}}),
er AS ({{explode_roles}}),
hosts AS (SELECT sheet_id, host_pos, max(host) AS host FROM sheet_cells GROUP BY sheet_id, host_pos),
named AS (
  SELECT c.sheet_id, c.host_pos, f.field,
    NOT (c.value IS NULL OR c.value IN ('', 'nan')) AS present
  FROM sheet_cells c JOIN f USING (sheet_id, field_pos)),
pres AS (SELECT DISTINCT sheet_id, host_pos, field FROM named WHERE present),
req AS (
  SELECT er.sheet_id, er.host_pos, er.host, rr.field FROM er JOIN role_rules rr ON rr.role = er.role_suffix
  UNION
  SELECT h.sheet_id, h.host_pos, h.host, m.field
  FROM hosts h JOIN (SELECT DISTINCT sheet_id, field FROM f WHERE mandatory) m USING (sheet_id))
SELECT DISTINCT r.sheet_id, r.host_pos, r.host, r.field FROM req r
WHERE NOT EXISTS (
  SELECT 1 FROM pres p WHERE p.sheet_id = r.sheet_id AND p.host_pos = r.host_pos AND p.field = r.field)
