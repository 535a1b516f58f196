WITH regions AS (
    SELECT feature_pos, geometry, if(feature_pos = 0, 'Velmora', name) AS state,
        CASE WHEN state = 'Velmora' THEN 'capital'
            WHEN state IN ('Ossuvane', 'Tirrowen') THEN 'islands' ELSE 'main' END AS panel
    FROM state_shapes
    WHERE feature_pos NOT IN (1, 10)
), totals AS (
    SELECT state, count(*) AS reports, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE state IS NOT NULL AND report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
    GROUP BY state
), polygons AS (
    SELECT feature_pos, unnest(geometry) AS polygon, generate_subscripts(geometry, 1) AS polygon_no
    FROM regions
), rings AS (
    SELECT feature_pos, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
        list_filter(unnest(polygon), lambda p: p[1] + p[2] IS NOT NULL) AS ring
    FROM polygons
), triangles AS (
    -- A fan of triangles from each ring's first point.
    SELECT feature_pos, polygon_no, ring_no,
        ((b[1] - a[1]) * (c[2] - a[2]) - (c[1] - a[1]) * (b[2] - a[2])) / 2 AS area,
        (a[1] + b[1] + c[1]) / 3 AS x, (a[2] + b[2] + c[2]) / 3 AS y
    FROM (
        SELECT * EXCLUDE (ring), ring[1] AS a, unnest(ring[:-2]) AS b, unnest(ring[2:]) AS c
        FROM rings
    )
), signed AS (
    SELECT *,
        sign(sum(area) OVER (PARTITION BY feature_pos, polygon_no, ring_no))
            * if(ring_no = 1, area, -area) AS weight
    FROM triangles
), centres AS (
    SELECT feature_pos, sum(weight) AS area,
        sum(weight * x) / sum(weight) AS centroid_x, sum(weight * y) / sum(weight) AS centroid_y
    FROM signed
    GROUP BY feature_pos
    HAVING abs(sum(weight)) > 1e-14
), shown AS (
    SELECT *,
        printf('%.2f', total_donation / nullif(sum(total_donation) OVER (), 0) * 100)::DOUBLE
            AS pct,
        min(total_donation) OVER () AS low, max(total_donation) OVER () AS high,
        (SELECT max(report_date) FROM facility_daily) AS window_end
    FROM regions LEFT JOIN totals USING (state) LEFT JOIN centres USING (feature_pos)
)
SELECT feature_pos, state, total_donation, pct,
    (total_donation - low) / greatest(high - low, 1) AS intensity, panel, centroid_x, centroid_y,
    concat_ws(chr(10), coalesce(state, 'n/a'), coalesce(total_donation::VARCHAR, 'n/a'),
        coalesce(pct || '%', 'n/a')) AS label,
    window_end - 49 AS window_start, window_end
FROM shown
