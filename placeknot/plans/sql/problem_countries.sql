SELECT coalesce(country, '') AS country, count(*) AS n FROM best_rows WHERE score < 30 GROUP BY 1 HAVING count(*) > 2
