-- Companies and the unknown member.
-- uses: stg_companies
SELECT * FROM stg_companies
UNION ALL
SELECT -1, 'Unknown', 'UNK', 'UNKNOWN', 0, 'UTC', 0
