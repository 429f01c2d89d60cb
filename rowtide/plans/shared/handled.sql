-- uses: classified
SELECT * FROM classified WHERE outcome = 'HANDLED'
