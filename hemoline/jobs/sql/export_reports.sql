WITH regions AS (
    SELECT feature_pos, if(feature_pos = 0, 'Velmora', name) AS state
    FROM state_shapes
    WHERE feature_pos NOT IN (1, 10)
), totals AS (
    SELECT state, coalesce(sum(daily), 0)::DOUBLE AS total_donation
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date >= (SELECT max(report_date) - 21 FROM facility_daily)
    GROUP BY state
), state_map AS (
    SELECT row_number() OVER (ORDER BY state NULLS LAST, feature_pos) AS place, state AS row_label,
        total_donation,
        printf('%.2f', total_donation / nullif(sum(total_donation) OVER (), 0) * 100)::DOUBLE AS pct
    FROM regions LEFT JOIN totals USING (state)
), months AS (
    SELECT last_day(unnest(generate_series(
        greatest(date_trunc('month', min(report_date)),
            date_trunc('month', max(report_date)) - INTERVAL 23 MONTH),
        date_trunc('month', max(report_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM facility_daily
), days AS (
    SELECT report_date, coalesce(sum(COLUMNS('^(blood_.*|daily)$')), 0) AS '\0'
    FROM facility_daily
    GROUP BY report_date
), trend AS (
    SELECT row_number() OVER (ORDER BY month_end) AS place, month_end::VARCHAR AS row_label,
        avg(COLUMNS('^(blood_.*|daily)$')) AS '\0'
    FROM months LEFT JOIN days ON last_day(report_date) = month_end
    GROUP BY month_end
), eligible AS (
    SELECT donor_id, year(visit_date) - birth_date AS age,
        count(donor_id) OVER (PARTITION BY donor_id) AS n,
        visit_date = max(visit_date) OVER () AS latest
    FROM visits
    WHERE year(visit_date) - birth_date <= 60
), frequency AS (
    SELECT DISTINCT donor_id, n FROM eligible WHERE n > 0
), segments (place, row_label, fewest, most, fewest_of_whole) AS (
    VALUES (1, 'Repeater', 2, 1e18, 1), (2, 'One Time', 1, 1, 1), (3, '2-3', 2, 3, 2),
        (4, '4-7', 4, 7, 2), (5, '8+', 8, 1e18, 2), (6, '1', 1, 1, NULL)
), rings AS (
    SELECT place, row_label, donors::DOUBLE AS donors,
        printf('%.1f', donors / nullif(whole, 0) * 100)::DOUBLE AS pct
    FROM (
        SELECT *, (SELECT count(*) FROM frequency WHERE n BETWEEN fewest AND most) AS donors,
            (SELECT count(*) FROM frequency WHERE n >= fewest_of_whole) AS whole
        FROM segments
    )
), age_bands (row_label, youngest, oldest) AS (
    VALUES ('17-24', 17, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), cells AS (
    SELECT row_number() OVER (ORDER BY row_label) AS place, row_label,
        count(*) FILTER (n = 1) AS new_donor, count(*) FILTER (n IN (2, 3)) AS donations_2_3,
        count(*) FILTER (n BETWEEN 4 AND 7) AS donations_4_7,
        count(*) FILTER (n >= 8) AS donations_8_plus
    FROM age_bands LEFT JOIN eligible ON latest AND age BETWEEN youngest AND oldest
    GROUP BY row_label
)
SELECT report, (place - 1)::INT AS row_pos, row_label, measure, value::DOUBLE AS value
FROM (
    SELECT 'regional_totals' AS report, *
    FROM state_map UNPIVOT INCLUDE NULLS (value FOR measure IN (total_donation, pct))
    UNION ALL
    SELECT 'monthly_trend', *
    FROM trend UNPIVOT INCLUDE NULLS
        (value FOR measure IN (blood_a, blood_b, blood_ab, blood_o, daily))
    UNION ALL
    SELECT 'retention_mix', * FROM rings UNPIVOT INCLUDE NULLS (value FOR measure IN (donors, pct))
    UNION ALL
    SELECT 'latest_day_crosstab', *
    FROM cells UNPIVOT
        (value FOR measure IN (new_donor, donations_2_3, donations_4_7, donations_8_plus))
)
