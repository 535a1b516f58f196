SELECT state, date_trunc('week', report_date)::DATE AS week_start, count(*) AS reports,
    coalesce(sum(list_sum([age_17_24, age_25_29, age_30_34, age_35_39, age_40_44, age_45_49,
        age_50_54, age_55_59, age_60_65, age_other])), 0)::BIGINT AS donors,
    100 * coalesce(sum(age_17_24), 0) / nullif(donors, 0) AS young_pct
FROM new_donors JOIN facility_state USING (hospital)
WHERE report_date IS NOT NULL AND state IS NOT NULL
GROUP BY state, week_start
