WITH lay AS (
    SELECT
    CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS ENUTS2_2013_pos,
    CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS ENUTS2_2013_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS ENUTS2_2013_d,
    CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS EDUCPL_pos,
    CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS EDUCPL_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="EDUCPL"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS EDUCPL_d
    FROM study_files WHERE path = 'codebooks/cx2021.xml'
),
rec AS (
    SELECT regexp_replace(line, '\r$', '') AS l, lay.* FROM census_lines, lay WHERE extract_id = 'cx2021'
),
cut AS (
    SELECT CASE WHEN length(l) >= ENUTS2_2013_pos + ENUTS2_2013_w - 1 AND regexp_full_match(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)), '[0-9]+') THEN CAST(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)) AS BIGINT) END AS ENUTS2_2013, CASE WHEN length(l) >= EDUCPL_pos + EDUCPL_w - 1 AND regexp_full_match(trim(substr(l, EDUCPL_pos, EDUCPL_w)), '[0-9]+') THEN CAST(trim(substr(l, EDUCPL_pos, EDUCPL_w)) AS BIGINT) END AS EDUCPL FROM rec
),
counts AS (SELECT ENUTS2_2013, EDUCPL, COUNT(*) AS n_records FROM cut GROUP BY ENUTS2_2013, EDUCPL),
coded AS (
    SELECT *, CASE WHEN EDUCPL IN (12, 20) THEN 'PRIMARY' WHEN EDUCPL IN (40, 41, 42, 43, 50) THEN 'SECONDARY'
                   WHEN EDUCPL IN (70, 71, 72, 73) THEN 'UNIVERSITY' END AS level
    FROM counts
),
lv AS (SELECT ENUTS2_2013, level, CAST(SUM(n_records) AS BIGINT) AS count FROM coded WHERE level IS NOT NULL GROUP BY ENUTS2_2013, level),
shapes AS (
    SELECT CAST(trim(ENUTS2) AS BIGINT) AS region_code, region_name, geometry FROM region_boundaries
    WHERE CNTRY_NAME = 'Aurelia' AND geometry IS NOT NULL
),
levels AS (SELECT DISTINCT level FROM lv),
joined AS (
    SELECT COALESCE(c.level, s.level) AS level, COALESCE(c.ENUTS2_2013, s.region_code) AS region_code,
           c.count, s.region_name, s.geometry
    FROM lv c FULL OUTER JOIN (SELECT levels.level, shapes.* FROM levels, shapes) s
      ON c.level = s.level AND c.ENUTS2_2013 = s.region_code
),
mm AS (SELECT level, MIN(count) AS lo, MAX(count) AS hi FROM joined GROUP BY level),
normed AS (
    SELECT j.*, CASE WHEN mm.hi > mm.lo THEN CAST(j.count - mm.lo AS DOUBLE) / (mm.hi - mm.lo) END AS norm
    FROM joined j JOIN mm USING (level)
),
done AS (SELECT 1)
SELECT level, region_code, region_name, count, norm, geometry FROM normed WHERE geometry IS NOT NULL
