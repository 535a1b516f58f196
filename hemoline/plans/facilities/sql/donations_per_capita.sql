WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), years AS (
    SELECT state, year(report_date)::INT AS report_year,
        coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM located
    GROUP BY ALL
)
SELECT years.*, census_year, population, 1000 * total_donation / population AS per_thousand
FROM years
ASOF LEFT JOIN (SELECT * FROM state_population WHERE population > 0) census
    ON census.state = years.state AND report_year >= census_year
