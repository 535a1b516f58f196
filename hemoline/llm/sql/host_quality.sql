WITH texts AS (
    -- The sources are taken to be bare host names.
    SELECT doc_id, source AS host, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS steps (step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, host
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, avg(base_failed::INT) AS rate
    FROM measured
    WHERE host IS NOT NULL
    GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, avg(1 / docs) AS sampling,
        var_pop(rate) - mean * (1 - mean) * sampling AS spread,
        greatest(least(if(spread > 0, mean * (1 - mean) * (1 - sampling) / spread - 1, NULL), 1000), 2)
            AS strength
    FROM hosts
), shrunk AS (
    SELECT host, (rate * docs + mean * strength) / (docs + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT measured.* EXCLUDE (host), NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
    measured.host, host_failure_rate
FROM measured LEFT JOIN shrunk USING (host)
