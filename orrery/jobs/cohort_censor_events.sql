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
cbase_entries AS (
    SELECT co.person_id, co.condition_start_date AS d,
           op.observation_period_start_date AS ps, op.observation_period_end_date AS pe
    FROM condition_occurrence co
    JOIN observation_period op
      ON op.person_id = co.person_id
     AND co.condition_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
    WHERE co.condition_concept_id IN (
        SELECT concept_id FROM expanded WHERE definition = 'definitions/target_censored_by_infection.json' AND codeset_id = 0)
),
cbase_first AS (
    SELECT person_id, MIN(d) AS s FROM cbase_entries GROUP BY person_id
),
cbase AS (
    SELECT f.person_id AS subject_id, f.s AS cohort_start_date,
           MAX(e.pe) AS cohort_end_date, MIN(e.ps) AS period_start
    FROM cbase_first f JOIN cbase_entries e ON e.person_id = f.person_id AND e.d = f.s
    GROUP BY f.person_id, f.s
),
censor_ev AS (
    SELECT DISTINCT person_id, condition_start_date AS d FROM condition_occurrence
    WHERE condition_concept_id IN (
        SELECT concept_id FROM expanded
        WHERE definition = 'definitions/target_censored_by_infection.json' AND codeset_id = 1)
),
censored AS (
    SELECT c.subject_id, c.cohort_start_date,
           CASE WHEN MIN(ev.d) IS NULL THEN c.cohort_end_date ELSE LEAST(c.cohort_end_date, MIN(ev.d)) END AS cohort_end_date
    FROM cbase c LEFT JOIN censor_ev ev ON ev.person_id = c.subject_id AND ev.d >= c.cohort_start_date
    GROUP BY c.subject_id, c.cohort_start_date, c.cohort_end_date
),
clipped AS (
    SELECT subject_id, GREATEST(cohort_start_date, DATE '2016-01-01') AS cohort_start_date,
           LEAST(cohort_end_date, DATE '2023-12-31') AS cohort_end_date
    FROM censored
    WHERE GREATEST(cohort_start_date, DATE '2016-01-01') <= LEAST(cohort_end_date, DATE '2023-12-31')
),
done AS (SELECT 1)
SELECT CAST(4 AS INT) AS cohort_definition_id, subject_id, cohort_start_date, cohort_end_date FROM censored
