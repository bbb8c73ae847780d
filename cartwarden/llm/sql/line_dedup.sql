-- Each document without the lines that over 1% of its source's documents contain, and at least five.
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
),
totals AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS holders FROM lines
),
judged AS (
    SELECT doc_id, line, place, trimmed <> '' AND holders >= 5 AND 100 * holders > pages AS is_boilerplate
    FROM counted JOIN totals ON counted.source IS NOT DISTINCT FROM totals.source
)
SELECT doc_id, source,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') END AS text,
       count(line) AS n_lines,
       count(*) FILTER (is_boilerplate) AS n_lines_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
