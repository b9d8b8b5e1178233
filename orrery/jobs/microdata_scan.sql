WITH lay AS (
    SELECT
    CAST(regexp_extract(content, '<var ID="COUNTRY"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS COUNTRY_pos,
    CAST(regexp_extract(content, '<var ID="COUNTRY"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS COUNTRY_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="COUNTRY"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS COUNTRY_d,
    CAST(regexp_extract(content, '<var ID="YEAR"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS YEAR_pos,
    CAST(regexp_extract(content, '<var ID="YEAR"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS YEAR_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="YEAR"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS YEAR_d,
    CAST(regexp_extract(content, '<var ID="SERIAL"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS SERIAL_pos,
    CAST(regexp_extract(content, '<var ID="SERIAL"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS SERIAL_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="SERIAL"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS SERIAL_d,
    CAST(regexp_extract(content, '<var ID="PERNUM"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS PERNUM_pos,
    CAST(regexp_extract(content, '<var ID="PERNUM"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS PERNUM_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="PERNUM"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS PERNUM_d,
    CAST(regexp_extract(content, '<var ID="PERWT"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS PERWT_pos,
    CAST(regexp_extract(content, '<var ID="PERWT"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS PERWT_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="PERWT"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS PERWT_d,
    CAST(regexp_extract(content, '<var ID="AGE"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS AGE_pos,
    CAST(regexp_extract(content, '<var ID="AGE"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS AGE_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="AGE"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS AGE_d,
    CAST(regexp_extract(content, '<var ID="SEX"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS SEX_pos,
    CAST(regexp_extract(content, '<var ID="SEX"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS SEX_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="SEX"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS SEX_d,
    CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS ENUTS2_2013_pos,
    CAST(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS ENUTS2_2013_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="ENUTS2_2013"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS ENUTS2_2013_d,
    CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS EDUCPL_pos,
    CAST(regexp_extract(content, '<var ID="EDUCPL"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS EDUCPL_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="EDUCPL"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS EDUCPL_d,
    CAST(regexp_extract(content, '<var ID="EMPSTAT"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS EMPSTAT_pos,
    CAST(regexp_extract(content, '<var ID="EMPSTAT"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS EMPSTAT_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="EMPSTAT"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS EMPSTAT_d,
    CAST(regexp_extract(content, '<var ID="INCWAGE"[^>]*>\s*<location StartPos="(\d+)"', 1) AS INT) AS INCWAGE_pos,
    CAST(regexp_extract(content, '<var ID="INCWAGE"[^>]*>\s*<location [^>]*width="(\d+)"', 1) AS INT) AS INCWAGE_w,
    CAST(COALESCE(NULLIF(regexp_extract(content, '<var ID="INCWAGE"[^>]*dcml="(\d+)"', 1), ''), '0') AS INT) AS INCWAGE_d
    FROM study_files WHERE path = 'codebooks/cx2021.xml'
),
rec AS (
    SELECT regexp_replace(line, '\r$', '') AS l, lay.* FROM census_lines, lay WHERE extract_id = 'cx2021'
),
done AS (SELECT 1)
SELECT CASE WHEN length(l) >= COUNTRY_pos + COUNTRY_w - 1 AND regexp_full_match(trim(substr(l, COUNTRY_pos, COUNTRY_w)), '[0-9]+') THEN CAST(trim(substr(l, COUNTRY_pos, COUNTRY_w)) AS BIGINT) END AS COUNTRY,
       CASE WHEN length(l) >= YEAR_pos + YEAR_w - 1 AND regexp_full_match(trim(substr(l, YEAR_pos, YEAR_w)), '[0-9]+') THEN CAST(trim(substr(l, YEAR_pos, YEAR_w)) AS BIGINT) END AS YEAR,
       CASE WHEN length(l) >= SERIAL_pos + SERIAL_w - 1 AND regexp_full_match(trim(substr(l, SERIAL_pos, SERIAL_w)), '[0-9]+') THEN CAST(trim(substr(l, SERIAL_pos, SERIAL_w)) AS BIGINT) END AS SERIAL,
       CASE WHEN length(l) >= PERNUM_pos + PERNUM_w - 1 AND regexp_full_match(trim(substr(l, PERNUM_pos, PERNUM_w)), '[0-9]+') THEN CAST(trim(substr(l, PERNUM_pos, PERNUM_w)) AS BIGINT) END AS PERNUM,
       CASE WHEN PERWT_d > 0 THEN CAST(CASE WHEN length(l) >= PERWT_pos + PERWT_w - 1 AND regexp_full_match(trim(substr(l, PERWT_pos, PERWT_w)), '[0-9]+') THEN CAST(trim(substr(l, PERWT_pos, PERWT_w)) AS BIGINT) END AS DOUBLE) / power(10, PERWT_d) ELSE CASE WHEN length(l) >= PERWT_pos + PERWT_w - 1 AND regexp_full_match(trim(substr(l, PERWT_pos, PERWT_w)), '[0-9]+') THEN CAST(trim(substr(l, PERWT_pos, PERWT_w)) AS BIGINT) END END AS PERWT,
       CASE WHEN length(l) >= AGE_pos + AGE_w - 1 AND regexp_full_match(trim(substr(l, AGE_pos, AGE_w)), '[0-9]+') THEN CAST(trim(substr(l, AGE_pos, AGE_w)) AS BIGINT) END AS AGE,
       CASE WHEN length(l) >= SEX_pos + SEX_w - 1 AND regexp_full_match(trim(substr(l, SEX_pos, SEX_w)), '[0-9]+') THEN CAST(trim(substr(l, SEX_pos, SEX_w)) AS BIGINT) END AS SEX,
       CASE WHEN length(l) >= ENUTS2_2013_pos + ENUTS2_2013_w - 1 AND regexp_full_match(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)), '[0-9]+') THEN CAST(trim(substr(l, ENUTS2_2013_pos, ENUTS2_2013_w)) AS BIGINT) END AS ENUTS2_2013,
       CASE WHEN length(l) >= EDUCPL_pos + EDUCPL_w - 1 AND regexp_full_match(trim(substr(l, EDUCPL_pos, EDUCPL_w)), '[0-9]+') THEN CAST(trim(substr(l, EDUCPL_pos, EDUCPL_w)) AS BIGINT) END AS EDUCPL,
       CASE WHEN length(l) >= EMPSTAT_pos + EMPSTAT_w - 1 AND regexp_full_match(trim(substr(l, EMPSTAT_pos, EMPSTAT_w)), '[0-9]+') THEN CAST(trim(substr(l, EMPSTAT_pos, EMPSTAT_w)) AS BIGINT) END AS EMPSTAT,
       CASE WHEN length(l) >= INCWAGE_pos + INCWAGE_w - 1 AND regexp_full_match(trim(substr(l, INCWAGE_pos, INCWAGE_w)), '[0-9]+') THEN CAST(trim(substr(l, INCWAGE_pos, INCWAGE_w)) AS BIGINT) END AS INCWAGE
FROM rec
