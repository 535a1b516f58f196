WITH kept AS (
    SELECT year(visit_date) - birth_date AS n FROM visits WHERE n IS NOT NULL
), extent AS (
    SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS low, greatest(max(n) - min(n), 1) AS width
    FROM kept
    HAVING count(*) > 0
)
SELECT bin_no::INT AS bin_no, low + bin_no * width / 21 AS lower_edge,
    low + (bin_no + 1) * width / 21 AS upper_edge,
    (
        SELECT count(*) FROM kept
        WHERE (n - low) * 21 >= bin_no * width
            AND ((n - low) * 21 < (bin_no + 1) * width OR bin_no = 20)
    ) AS visits
FROM extent, range(21) AS bins (bin_no)
