CASE c.CLAIM_TYPE WHEN 2 THEN 'Corporate' WHEN 1 THEN 'Private' ELSE 'Unknown' END
