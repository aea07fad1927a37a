SELECT DISTINCT line FROM backup_lines WHERE regexp_matches(line, 'zoneinfo') ORDER BY line
