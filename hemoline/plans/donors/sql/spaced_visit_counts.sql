WITH RECURSIVE days AS (
    SELECT DISTINCT donor_id, visit_date
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), counted AS (
    SELECT donor_id, min(visit_date) AS day FROM days GROUP BY donor_id
    UNION ALL
    SELECT donor_id, min(visit_date)
    FROM counted JOIN days USING (donor_id)
    WHERE visit_date >= day + 56
    GROUP BY donor_id
)
SELECT donor_id, visit_days, count(*)::INT AS counted_days, max(day) AS last_counted
FROM counted
JOIN (SELECT donor_id, count(*)::INT AS visit_days FROM days GROUP BY donor_id) USING (donor_id)
GROUP BY ALL
