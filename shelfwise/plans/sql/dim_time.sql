-- 5,000 days ending on 2026-01-01.
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_of_week
FROM (SELECT CAST(DATE '2026-01-01' - CAST(i AS INTEGER) AS DATE) AS d FROM range(5000) t(i))
