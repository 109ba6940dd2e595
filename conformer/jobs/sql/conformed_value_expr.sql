TRY_CAST(CAST(c.AMOUNT AS VARCHAR) AS DECIMAL(16, 5))
