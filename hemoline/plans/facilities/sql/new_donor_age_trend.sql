WITH bands AS (
    SELECT state, date_trunc('quarter', report_date)::DATE AS quarter_start,
        unnest(['17-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-65',
            'other']) AS age_band,
        unnest([age_17_24, age_25_29, age_30_34, age_35_39, age_40_44, age_45_49, age_50_54,
            age_55_59, age_60_65, age_other]) AS n
    FROM new_donors JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), mix AS (
    SELECT state, quarter_start, age_band, coalesce(sum(n), 0)::BIGINT AS donors,
        100 * donors / nullif(sum(donors) OVER (PARTITION BY state, quarter_start), 0) AS pct
    FROM bands
    GROUP BY state, quarter_start, age_band
)
SELECT mix.*, ago.pct AS year_ago_pct
FROM mix
LEFT JOIN mix ago ON ago.state = mix.state AND ago.age_band = mix.age_band
    AND ago.quarter_start + INTERVAL 1 YEAR = mix.quarter_start
