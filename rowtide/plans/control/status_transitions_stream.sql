-- uses: effective_commands
SELECT seq, config_id, status_before AS from_status, status_after AS to_status, msg, issued_at
FROM effective_commands
