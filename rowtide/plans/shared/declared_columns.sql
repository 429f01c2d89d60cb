SELECT history_id, def.*
FROM (SELECT history_id, unnest(column_defs) AS def, generate_subscripts(column_defs, 1) AS place FROM schema_history)
WHERE def.name IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY history_id, def.name)
