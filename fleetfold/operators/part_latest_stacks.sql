SELECT * FROM stack_events
QUALIFY row_number() OVER (PARTITION BY stack_id ORDER BY observed_at DESC, seq DESC) = 1
