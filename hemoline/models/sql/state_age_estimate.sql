WITH RECURSIVE age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), states AS (
    SELECT state, sum(daily) AS state_target
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE state IS NOT NULL
    GROUP BY state
    HAVING sum(daily) > 0
), bands AS (
    SELECT age_band,
        (SELECT sum(state_target) FROM states) * count(visit_date) / sum(count(visit_date)) OVER ()
            AS band_target
    FROM age_bands LEFT JOIN visits ON year(visit_date) - birth_date BETWEEN youngest AND oldest
    GROUP BY age_band
    QUALIFY sum(count(visit_date)) OVER () > 0
), newcomers AS (
    SELECT state, replace(measure[5:], '_', '-') AS age_band, sum(n) AS n
    FROM (UNPIVOT new_donors ON COLUMNS('^age_') INTO NAME measure VALUE n)
    JOIN facility_state USING (hospital)
    GROUP BY ALL
), fit AS (
    SELECT 0 AS step, state, age_band, state_target, band_target,
        (1 + greatest(coalesce(n, 0), 0))::DOUBLE AS donations
    FROM (SELECT * FROM states, bands) LEFT JOIN newcomers USING (state, age_band)
    UNION ALL
    SELECT step + 1, state, age_band, state_target, band_target,
        CASE WHEN donations = 0 THEN 0
            WHEN step % 2 = 0
                THEN donations * band_target / sum(donations) OVER (PARTITION BY age_band)
            ELSE donations * state_target / sum(donations) OVER (PARTITION BY state) END
    FROM fit
    WHERE step < 400
)
SELECT state, age_band, donations FROM fit WHERE step = 400
