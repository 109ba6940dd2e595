CASE WHEN starts_with(c.CLAIM_ID, 'CL') THEN 'COINSURANCE' WHEN starts_with(c.CLAIM_ID, 'RX') THEN 'REINSURANCE' ELSE '' END
