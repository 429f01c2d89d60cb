-- uses: invoice_states, restore_cut
SELECT * EXCLUDE (pos, op), pos AS last_pos FROM invoice_states
WHERE coalesce(pos < (FROM restore_cut), true)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pos DESC NULLS LAST) = 1 AND op <> 'd'
