SELECT 'donor_id' AS column_name, count(*) AS total_rows, count(*) - count(donor_id) AS null_count,
    count(DISTINCT donor_id) AS distinct_count, min(donor_id) AS min_value,
    max(donor_id) AS max_value
FROM visits
UNION ALL
SELECT 'visit_date', count(*), count(*) - count(visit_date), count(DISTINCT visit_date),
    min(visit_date)::VARCHAR, max(visit_date)::VARCHAR
FROM visits
UNION ALL
SELECT 'birth_date', count(*), count(*) - count(birth_date), count(DISTINCT birth_date),
    min(birth_date)::VARCHAR, max(birth_date)::VARCHAR
FROM visits
