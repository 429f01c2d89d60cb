-- uses: account_log
SELECT account_no, pos, op,
  sha256('demo:' || nullif(
    translate(trim(image.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
  )) AS email_token,
  regexp_replace(left(image.phone, length(image.phone) - length(ending)), '[0-9]', '*', 'g') || ending AS phone_masked,
  image.tier
FROM (
  SELECT *, regexp_extract(image.phone, '([0-9][^0-9]*){0,2}$') AS ending
  FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM account_log)
)
