WITH lay AS (
    SELECT regexp_extract(path, 'codebooks/(.*)\.xml', 1) AS extract_id,
           CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS ENUTS2_2013_pos,
           CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS ENUTS2_2013_w,
           CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS EDUCPL_pos,
           CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS EDUCPL_w
    FROM study_files WHERE path LIKE 'codebooks/%.xml'
),
rec AS (
    SELECT c.extract_id, regexp_replace(c.line, '\r$', '') AS l, lay.* EXCLUDE (extract_id)
    FROM census_lines c JOIN lay ON lay.extract_id = c.extract_id
),
cut AS (
    SELECT extract_id, CASE WHEN length(l) >= ENUTS2_2013_pos + ENUTS2_2013_w - 1 AND regexp_full_match(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)), '[0-9]+') THEN CAST(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)) AS BIGINT) END AS ENUTS2_2013, CASE WHEN length(l) >= EDUCPL_pos + EDUCPL_w - 1 AND regexp_full_match(trim(substr(l, EDUCPL_pos, EDUCPL_w)), '[0-9]+') THEN CAST(trim(substr(l, EDUCPL_pos, EDUCPL_w)) AS BIGINT) END AS EDUCPL FROM rec
),
coded AS (
    SELECT *, CASE WHEN EDUCPL IN (12, 20) THEN 'PRIMARY' WHEN EDUCPL IN (40, 41, 42, 43, 50) THEN 'SECONDARY'
                   WHEN EDUCPL IN (70, 71, 72, 73) THEN 'UNIVERSITY' END AS level
    FROM cut
)
SELECT extract_id, ENUTS2_2013, level, COUNT(*) AS count FROM coded WHERE level IS NOT NULL
GROUP BY extract_id, ENUTS2_2013, level
