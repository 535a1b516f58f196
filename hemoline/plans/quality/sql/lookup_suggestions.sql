WITH unlisted AS (
    SELECT hospital, coalesce(sum(daily), 0)::BIGINT AS lost_donations
    FROM facility_daily ANTI JOIN facility_state USING (hospital)
    WHERE hospital IS NOT NULL
    GROUP BY hospital
), forms AS (
    SELECT hospital, regexp_replace(trim(lower(hospital), ' '), ' +', ' ', 'g') AS form
    FROM (SELECT hospital FROM unlisted UNION SELECT hospital FROM facility_state)
), accents AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(form, '[^[:ascii:]]')) AS letter FROM forms)
), plain AS (
    -- levenshtein() counts bytes, so the unused capitals stand in for up to 26 accented letters.
    SELECT hospital, translate(form, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM forms, accents
), nearest AS (
    SELECT u.hospital, s.hospital AS suggestion, levenshtein(u.form, s.form)::INT AS distance, state
    FROM (SELECT * FROM unlisted JOIN plain USING (hospital)) u
    JOIN (SELECT * FROM facility_state JOIN plain USING (hospital)) s
        ON abs(length(u.form) - length(s.form)) <= 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.hospital ORDER BY distance, s.hospital) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (hospital)
