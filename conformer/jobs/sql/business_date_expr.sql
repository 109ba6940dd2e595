CASE WHEN regexp_matches(c.DATE_OF_LOSS, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
     THEN CAST(try_strptime(c.DATE_OF_LOSS, '%d.%m.%Y') AS DATE) END
