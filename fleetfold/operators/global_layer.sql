WITH s AS ({{part_filled}}),
names AS ({{part_field_names}}),
st AS (
  SELECT sheet_id, field_pos,
    bool_and(value IS NOT NULL AND contains(value, host)) AS t_ok,
    count(DISTINCT replace(value, host, '"{{ inventory_hostname }}"')) AS t_nd,
    min(replace(value, host, '"{{ inventory_hostname }}"')) AS t_val,
    count(DISTINCT value) AS nd, min(value) AS u_val
  FROM s GROUP BY sheet_id, field_pos),
c AS (
  SELECT sheet_id, field_pos, value, count(*) AS votes,
    sum(count(*)) OVER (PARTITION BY sheet_id, field_pos) AS n
  FROM s GROUP BY sheet_id, field_pos, value),
maj AS (SELECT sheet_id, field_pos, value AS m_val, true AS has_m FROM c WHERE 2 * votes > n)
SELECT st.sheet_id, st.field_pos, names.field,
  CASE WHEN t_ok AND t_nd = 1 THEN 'template' WHEN nd = 1 THEN 'unanimous'
       WHEN has_m THEN 'majority' ELSE 'none' END AS rule,
  CASE WHEN t_ok AND t_nd = 1 THEN t_val WHEN nd = 1 THEN u_val WHEN has_m THEN m_val END AS value
FROM st LEFT JOIN maj USING (sheet_id, field_pos) LEFT JOIN names USING (sheet_id, field_pos)
