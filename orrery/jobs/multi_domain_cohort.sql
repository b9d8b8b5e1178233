WITH defs AS (
    SELECT path, CAST(content AS JSON) AS j
    FROM study_files
    WHERE path LIKE 'definitions/%.json' AND json_valid(content)
),
sets AS (
    SELECT path, unnest(json_extract(j, '$.ConceptSets[*]')) AS cs FROM defs
),
items AS (
    SELECT path AS definition,
           CAST(json_extract_string(cs, '$.id') AS INT) AS codeset_id,
           unnest(json_extract(cs, '$.expression.items[*]')) AS it
    FROM sets
),
listed AS (
    SELECT definition, codeset_id,
           CAST(json_extract_string(it, '$.concept.CONCEPT_ID') AS BIGINT) AS concept_id,
           COALESCE(CAST(json_extract_string(it, '$.includeDescendants') AS BOOLEAN), false) AS include_descendants
    FROM items
),
expanded AS (
    SELECT definition, codeset_id, concept_id FROM listed
    UNION
    SELECT l.definition, l.codeset_id, ca.descendant_concept_id
    FROM listed l JOIN concept_ancestor ca ON ca.ancestor_concept_id = l.concept_id
    WHERE l.include_descendants
),
md AS (
    SELECT codeset_id, concept_id FROM expanded WHERE definition = 'definitions/multi_domain_entry.json'
),
ev AS (
    SELECT person_id, condition_start_date AS d FROM condition_occurrence
    WHERE condition_concept_id IN (SELECT concept_id FROM md WHERE codeset_id = 0)
    UNION ALL
    SELECT person_id, drug_exposure_start_date FROM drug_exposure
    WHERE drug_concept_id IN (SELECT concept_id FROM md WHERE codeset_id = 1)
    UNION ALL
    SELECT person_id, measurement_date FROM measurement
    WHERE measurement_concept_id IN (SELECT concept_id FROM md WHERE codeset_id = 2)
),
spans AS (
    SELECT ev.person_id, ev.d AS s, MAX(op.observation_period_end_date) AS e
    FROM ev JOIN observation_period op ON op.person_id = ev.person_id
     AND ev.d BETWEEN op.observation_period_start_date AND op.observation_period_end_date
    GROUP BY ev.person_id, ev.d
),
marked AS (
    SELECT *, MAX(e) OVER (PARTITION BY person_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM spans
),
numbered AS (
    SELECT *, SUM(CASE WHEN prev_end IS NULL OR s > prev_end + 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY person_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS era
    FROM marked
)
SELECT CAST(5 AS INT) AS cohort_definition_id, person_id AS subject_id, MIN(s) AS cohort_start_date, MAX(e) AS cohort_end_date
FROM numbered GROUP BY person_id, era
