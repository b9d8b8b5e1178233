WITH defs AS (
    SELECT CAST(regexp_extract(path, '(\d+)\.json$', 1) AS INT) AS id, CAST(content AS JSON) AS j
    FROM definition_library
    WHERE json_valid(content)
),
items AS (
    SELECT id, CAST(json_extract_string(cs, '$.id') AS INT) AS codeset_id,
           unnest(json_extract(cs, '$.expression.items[*]')) AS it
    FROM (SELECT id, unnest(json_extract(j, '$.ConceptSets[*]')) AS cs FROM defs)
),
listed AS (
    SELECT id, codeset_id, CAST(json_extract_string(it, '$.concept.CONCEPT_ID') AS BIGINT) AS concept_id,
           COALESCE(CAST(json_extract_string(it, '$.includeDescendants') AS BOOLEAN), false) AS deep,
           COALESCE(CAST(json_extract_string(it, '$.isExcluded') AS BOOLEAN), false) AS excluded
    FROM items
),
reached AS (
    SELECT id, codeset_id, excluded, concept_id FROM listed
    UNION
    SELECT id, codeset_id, excluded, descendant_concept_id
    FROM listed JOIN concept_ancestor ON ancestor_concept_id = concept_id WHERE deep
),
codesets AS (
    SELECT id, codeset_id, concept_id FROM reached GROUP BY ALL HAVING NOT bool_or(excluded)
),
criteria AS (
    SELECT id, c, CASE WHEN json_extract(c, '$.DrugExposure') IS NULL THEN 'condition' ELSE 'drug' END AS domain
    FROM (SELECT id, unnest(json_extract(j, '$.PrimaryCriteria.CriteriaList[*]')) AS c FROM defs)
),
events AS (
    SELECT 'condition' AS domain, person_id, condition_concept_id AS concept_id, condition_start_date AS d FROM condition_occurrence
    UNION ALL
    SELECT 'drug', person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure
),
matches AS (
    SELECT k.id, e.person_id, e.d, MIN(e.d) OVER (PARTITION BY k.id, k.c, e.person_id) AS first_d,
           COALESCE(CAST(json_extract_string(k.c, '$.*.First') [1] AS BOOLEAN), false) AS only_first
    FROM criteria k
    JOIN codesets s ON s.id = k.id AND s.codeset_id = CAST(json_extract_string(k.c, '$.*.CodesetId') [1] AS INT)
    JOIN events e ON e.domain = k.domain AND e.concept_id = s.concept_id
),
entries AS (
    SELECT m.id, m.person_id, m.d, MAX(p.observation_period_end_date) AS last_day,
           MIN(m.d) OVER (PARTITION BY m.id, m.person_id) AS first_entry
    FROM matches m
    JOIN defs ON defs.id = m.id
    JOIN observation_period p ON p.person_id = m.person_id
     AND m.d >= p.observation_period_start_date + COALESCE(CAST(json_extract_string(j, '$.PrimaryCriteria.ObservationWindow.PriorDays') AS INT), 0)
     AND m.d <= p.observation_period_end_date - COALESCE(CAST(json_extract_string(j, '$.PrimaryCriteria.ObservationWindow.PostDays') AS INT), 0)
    WHERE NOT m.only_first OR m.d = m.first_d
    GROUP BY m.id, m.person_id, m.d
),
kept AS (
    SELECT e.*, json_extract(j, '$.EndStrategy') AS strategy
    FROM entries e JOIN defs ON defs.id = e.id
    WHERE json_extract_string(j, '$.PrimaryCriteria.PrimaryCriteriaLimit.Type') = 'All' OR d = first_entry
),
exposures AS (
    SELECT defs.id, x.person_id, x.drug_exposure_start_date AS s,
           GREATEST(x.drug_exposure_start_date, COALESCE(x.drug_exposure_end_date, x.drug_exposure_start_date + x.days_supply, x.drug_exposure_start_date + 1)) AS e,
           CAST(json_extract_string(j, '$.EndStrategy.CustomEra.GapDays') AS INT) AS gap
    FROM defs
    JOIN codesets c ON c.id = defs.id AND c.codeset_id = CAST(json_extract_string(j, '$.EndStrategy.CustomEra.DrugCodesetId') AS INT)
    JOIN drug_exposure x ON x.drug_concept_id = c.concept_id
),
marked AS (
    SELECT *, MAX(e) OVER (PARTITION BY id, person_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM exposures
),
numbered AS (
    SELECT *, SUM(CASE WHEN before IS NULL OR s > before + gap THEN 1 ELSE 0 END) OVER (PARTITION BY id, person_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS era FROM marked
),
eras AS (
    SELECT id, person_id, era, MIN(s) AS s, MAX(e) AS e FROM numbered GROUP BY id, person_id, era
),
spans AS (
    SELECT k.id, k.person_id, k.d AS s,
           LEAST(k.last_day, COALESCE(
               k.d + CAST(json_extract_string(strategy, '$.DateOffset.Offset') AS INT),
               r.e + CAST(json_extract_string(strategy, '$.CustomEra.Offset') AS INT), k.last_day)) AS e
    FROM kept k LEFT JOIN eras r ON r.id = k.id AND r.person_id = k.person_id AND k.d BETWEEN r.s AND r.e
),
spans_marked AS (
    SELECT *, MAX(e) OVER (PARTITION BY id, person_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM spans
),
spans_numbered AS (
    SELECT *, SUM(CASE WHEN before IS NULL OR s > before THEN 1 ELSE 0 END) OVER (PARTITION BY id, person_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS span FROM spans_marked
)
SELECT id AS cohort_definition_id, person_id AS subject_id, MIN(s) AS cohort_start_date, MAX(e) AS cohort_end_date
FROM spans_numbered
GROUP BY id, person_id, span
