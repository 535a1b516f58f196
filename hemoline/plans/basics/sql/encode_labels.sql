WITH ranked AS (
    SELECT report_date, daily, dense_rank() OVER (ORDER BY state) AS state_no,
        dense_rank() OVER (ORDER BY hospital) AS hospital_no
    FROM facility_daily LEFT JOIN facility_state USING (hospital)
)
SELECT report_date, state_no - 1 AS state_id,
    max(state_no) OVER () + hospital_no - 1 AS hospital_id,
    daily
FROM ranked
