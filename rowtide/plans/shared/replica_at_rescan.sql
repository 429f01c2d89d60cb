-- uses: invoice_states, rescan_cut
SELECT * EXCLUDE (pos, op) FROM invoice_states
WHERE coalesce(pos < (FROM rescan_cut), true)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pos DESC NULLS LAST) = 1 AND op <> 'd'
