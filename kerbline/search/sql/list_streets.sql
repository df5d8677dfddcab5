SELECT row_number() OVER (ORDER BY blockface)::INT AS rank, blockface
FROM (SELECT DISTINCT blockface FROM enriched WHERE blockface IS NOT NULL)
QUALIFY rank <= 20
