SELECT DISTINCT * FROM account_changes WHERE op IN ('r', 'c', 'u', 'd')
