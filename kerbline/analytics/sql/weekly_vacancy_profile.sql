SELECT blockface, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day, count(*) AS weeks,
       sum(observed - occupied) / sum(observed) AS vacancy_rate,
       min((observed - occupied) / observed) AS worst_vacancy_rate
FROM block_hours
GROUP BY ALL
