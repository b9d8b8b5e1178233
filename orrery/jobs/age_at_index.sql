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
target_entries AS (
    SELECT co.person_id, co.condition_start_date AS d,
           op.observation_period_start_date AS ps, op.observation_period_end_date AS pe
    FROM condition_occurrence co
    JOIN observation_period op
      ON op.person_id = co.person_id
     AND co.condition_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
    WHERE co.condition_concept_id IN (
        SELECT concept_id FROM expanded WHERE definition = 'definitions/target_pressure.json' AND codeset_id = 0)
),
target_first AS (
    SELECT person_id, MIN(d) AS s FROM target_entries GROUP BY person_id
),
target AS (
    SELECT f.person_id AS subject_id, f.s AS cohort_start_date,
           MAX(e.pe) AS cohort_end_date, MIN(e.ps) AS period_start
    FROM target_first f JOIN target_entries e ON e.person_id = f.person_id AND e.d = f.s
    GROUP BY f.person_id, f.s
),
done AS (SELECT 1)
SELECT t.subject_id, CAST(year(t.cohort_start_date) - p.year_of_birth AS INT) AS age
FROM target t JOIN person p ON p.person_id = t.subject_id
