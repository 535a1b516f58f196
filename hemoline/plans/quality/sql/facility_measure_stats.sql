WITH measures AS (
    SELECT unnest(['daily', 'blood_a', 'blood_b', 'blood_o', 'blood_ab', 'donations_new',
        'donations_regular', 'donations_irregular']) AS measure
), present AS (
    UNPIVOT facility_daily ON COLUMNS(* EXCLUDE (report_date, hospital)) INTO NAME measure VALUE n
)
SELECT measure, (SELECT count(*) FROM facility_daily) - count(n) AS null_count,
    min(n) AS min_value, max(n) AS max_value, coalesce(sum(n), 0)::BIGINT AS total
FROM measures LEFT JOIN present USING (measure)
GROUP BY measure
