SELECT sheet_id, host_pos, field_pos, host, value, filled FROM ({{part_filled}})
