-- uses: invoice_states
SELECT * EXCLUDE (pos, op), pos AS last_pos FROM invoice_states
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pos DESC NULLS LAST) = 1 AND op <> 'd'
