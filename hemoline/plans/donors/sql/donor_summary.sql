WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), gaps AS (
    SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS gap
    FROM used
), islands AS (
    SELECT DISTINCT donor_id, year(visit_date) AS y,
        y - dense_rank() OVER (PARTITION BY donor_id ORDER BY year(visit_date)) AS island
    FROM used
), streaks AS (
    SELECT donor_id, max(years)::INT AS longest_streak
    FROM (SELECT donor_id, count(*) AS years FROM islands GROUP BY donor_id, island)
    GROUP BY donor_id
)
SELECT donor_id, count(*) AS visits, count(DISTINCT visit_date)::INT AS visit_days,
    min(visit_date) AS first_visit, max(visit_date) AS last_visit,
    ((SELECT max(visit_date) FROM used) - max(visit_date))::INT AS recency_days,
    max(nullif(gap, 0))::INT AS longest_gap, longest_streak
FROM gaps JOIN streaks USING (donor_id)
GROUP BY donor_id, longest_streak
