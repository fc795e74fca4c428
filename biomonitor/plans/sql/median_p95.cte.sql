probs AS (SELECT * FROM (VALUES (0.5, CAST(0.5 AS DECIMAL(6,5))), (0.95, CAST(0.95 AS DECIMAL(6,5)))) t(p, pd))
