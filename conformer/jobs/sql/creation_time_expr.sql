CASE WHEN regexp_matches(c.CREATION_DATE, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$')
     THEN CAST(try_strptime(c.CREATION_DATE, '%d.%m.%Y %H:%M') AS TIMESTAMP) END
