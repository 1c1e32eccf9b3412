SELECT g, CAST(count(DISTINCT s) AS BIGINT) AS subjects FROM quads GROUP BY g
