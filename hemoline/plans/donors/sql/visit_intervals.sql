WITH days AS (
    SELECT DISTINCT donor_id, visit_date
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), waits AS (
    SELECT least(row_number() OVER history - 1, 10)::INT AS return_no,
        visit_date - lag(visit_date) OVER history AS gap
    FROM days
    WINDOW history AS (PARTITION BY donor_id ORDER BY visit_date)
)
SELECT return_no, count(*) AS gaps, avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM waits
WHERE return_no > 0
GROUP BY return_no
