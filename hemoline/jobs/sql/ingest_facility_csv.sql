WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM facility_files
    )
), records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0 AS closed,
        list_transform(
            regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM lines
    WHERE line <> ''
), headers AS (
    SELECT file_id, len(fields) AS width,
        list_transform(
            ['date', 'hospital', 'daily', 'blood_a', 'blood_b', 'blood_o', 'blood_ab'],
            lambda required: list_position(fields, required)
        ) AS places,
        closed AND list_count(places) = 7 AS header_ok
    FROM records
    WHERE is_header
), bound AS (
    SELECT file_id, header_ok, closed AND len(fields) = width AS shaped,
        list_transform(places, lambda place: fields[place]) AS v
    FROM records JOIN headers USING (file_id)
    WHERE NOT is_header
), judged AS (
    SELECT *,
        v[1] IS NULL OR (
            regexp_full_match(v[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND coalesce(year(try_cast(v[1] AS DATE)) >= 1, false)
        ) AS dated,
        len(list_filter(v[3:7], lambda n: NOT regexp_full_match(n, '-?[0-9]{1,18}'))) = 0 AS counted
    FROM bound
), parsed AS (
    SELECT file_id, header_ok AND shaped AND NOT dated AS bad_date,
        CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN shaped AND dated AND counted THEN 'ok' ELSE 'bad_line' END AS status,
        if(status = 'ok', v[1], NULL)::DATE AS report_date,
        if(status = 'ok', v[2], NULL) AS hospital,
        if(status = 'ok', v[3], NULL)::BIGINT AS daily,
        if(status = 'ok', v[4], NULL)::BIGINT AS blood_a,
        if(status = 'ok', v[5], NULL)::BIGINT AS blood_b,
        if(status = 'ok', v[6], NULL)::BIGINT AS blood_o,
        if(status = 'ok', v[7], NULL)::BIGINT AS blood_ab
    FROM judged
)
SELECT * EXCLUDE (bad_date) FROM parsed
