SELECT count(*) AS total_rows, count(latitude) AS located_rows, count(latitude) > 0 AS ok FROM enriched
