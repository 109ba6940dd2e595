CASE WHEN regexp_matches(substring(regexp_replace(c.CLAIM_ID, '[A-Z]+_', '', 'g'), 1, 10), '^ *[+-]?[0-9]+ *$')
     THEN TRY_CAST(trim(substring(regexp_replace(c.CLAIM_ID, '[A-Z]+_', '', 'g'), 1, 10)) AS INTEGER) END
