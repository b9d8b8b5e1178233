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
t1 AS (SELECT 1 AS cohort_id, * FROM target),
fc AS (SELECT cohort_id, subject_id, cohort_start_date AS idx FROM t1),
demo AS (
    SELECT c.cohort_id, c.subject_id, p.gender_concept_id, p.race_concept_id, p.ethnicity_concept_id,
           CAST(2025 - p.year_of_birth AS INT) AS age
    FROM fc c JOIN person p ON p.person_id = c.subject_id
),
cond AS (
    SELECT c.cohort_id, c.subject_id, COUNT(DISTINCT ca.ancestor_concept_id) AS condition_count
    FROM fc c JOIN condition_occurrence co ON co.person_id = c.subject_id
    JOIN concept_ancestor ca ON ca.descendant_concept_id = co.condition_concept_id
    WHERE co.condition_start_date BETWEEN c.idx - 365 AND c.idx
    GROUP BY c.cohort_id, c.subject_id
),
drug AS (
    SELECT c.cohort_id, c.subject_id, COUNT(DISTINCT ca.ancestor_concept_id) AS drug_count,
           CAST(SUM(de.days_supply) AS BIGINT) AS total_days_supply,
           SUM(de.quantity) AS total_quantity, MAX(de.route_concept_id) AS max_common_route
    FROM fc c JOIN drug_exposure de ON de.person_id = c.subject_id
    JOIN concept_ancestor ca ON ca.descendant_concept_id = de.drug_concept_id
    WHERE de.drug_exposure_start_date BETWEEN c.idx - 365 AND c.idx
    GROUP BY c.cohort_id, c.subject_id
),
meas AS (
    SELECT c.cohort_id, c.subject_id, MAX(m.value_as_number) AS max_measurement_value,
           MAX(m.unit_concept_id) AS max_common_unit
    FROM fc c JOIN measurement m ON m.person_id = c.subject_id
    JOIN concept_ancestor ca ON ca.descendant_concept_id = m.measurement_concept_id
    WHERE m.measurement_date BETWEEN c.idx - 365 AND c.idx
    GROUP BY c.cohort_id, c.subject_id
),
proc AS (
    SELECT c.cohort_id, c.subject_id, COUNT(DISTINCT ca.ancestor_concept_id) AS procedure_count
    FROM fc c JOIN procedure_occurrence po ON po.person_id = c.subject_id
    JOIN concept_ancestor ca ON ca.descendant_concept_id = po.procedure_concept_id
    WHERE po.procedure_date BETWEEN c.idx - 365 AND c.idx
    GROUP BY c.cohort_id, c.subject_id
),
obs AS (
    SELECT c.cohort_id, c.subject_id, COUNT(DISTINCT o.observation_concept_id) AS observation_count,
           MAX(o.value_as_number) AS max_observation_value
    FROM fc c JOIN observation o ON o.person_id = c.subject_id
    WHERE o.observation_date BETWEEN c.idx - 365 AND c.idx
    GROUP BY c.cohort_id, c.subject_id
),
fkeys AS (
    SELECT cohort_id, subject_id FROM demo UNION SELECT cohort_id, subject_id FROM cond
    UNION SELECT cohort_id, subject_id FROM drug UNION SELECT cohort_id, subject_id FROM meas
    UNION SELECT cohort_id, subject_id FROM proc UNION SELECT cohort_id, subject_id FROM obs
),
features AS (
    SELECT k.cohort_id, k.subject_id, demo.gender_concept_id, demo.race_concept_id, demo.ethnicity_concept_id, demo.age,
           cond.condition_count, drug.drug_count, drug.total_days_supply, drug.total_quantity, drug.max_common_route,
           meas.max_measurement_value, meas.max_common_unit, proc.procedure_count,
           obs.observation_count, obs.max_observation_value
    FROM fkeys k
    LEFT JOIN demo USING (cohort_id, subject_id) LEFT JOIN cond USING (cohort_id, subject_id)
    LEFT JOIN drug USING (cohort_id, subject_id) LEFT JOIN meas USING (cohort_id, subject_id)
    LEFT JOIN proc USING (cohort_id, subject_id) LEFT JOIN obs USING (cohort_id, subject_id)
),
done AS (SELECT 1)
SELECT 'subject_id' AS variable, AVG(CAST(subject_id AS DOUBLE)) AS mean, CAST(MIN(subject_id) AS DOUBLE) AS min, CAST(MEDIAN(CAST(subject_id AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(subject_id) AS DOUBLE) AS max, COUNT(*) - COUNT(subject_id) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'gender_concept_id' AS variable, AVG(CAST(gender_concept_id AS DOUBLE)) AS mean, CAST(MIN(gender_concept_id) AS DOUBLE) AS min, CAST(MEDIAN(CAST(gender_concept_id AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(gender_concept_id) AS DOUBLE) AS max, COUNT(*) - COUNT(gender_concept_id) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'race_concept_id' AS variable, AVG(CAST(race_concept_id AS DOUBLE)) AS mean, CAST(MIN(race_concept_id) AS DOUBLE) AS min, CAST(MEDIAN(CAST(race_concept_id AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(race_concept_id) AS DOUBLE) AS max, COUNT(*) - COUNT(race_concept_id) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'ethnicity_concept_id' AS variable, AVG(CAST(ethnicity_concept_id AS DOUBLE)) AS mean, CAST(MIN(ethnicity_concept_id) AS DOUBLE) AS min, CAST(MEDIAN(CAST(ethnicity_concept_id AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(ethnicity_concept_id) AS DOUBLE) AS max, COUNT(*) - COUNT(ethnicity_concept_id) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'age' AS variable, AVG(CAST(age AS DOUBLE)) AS mean, CAST(MIN(age) AS DOUBLE) AS min, CAST(MEDIAN(CAST(age AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(age) AS DOUBLE) AS max, COUNT(*) - COUNT(age) AS nmissing, 'int' AS eltype FROM features
UNION ALL
SELECT 'condition_count' AS variable, AVG(CAST(condition_count AS DOUBLE)) AS mean, CAST(MIN(condition_count) AS DOUBLE) AS min, CAST(MEDIAN(CAST(condition_count AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(condition_count) AS DOUBLE) AS max, COUNT(*) - COUNT(condition_count) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'drug_count' AS variable, AVG(CAST(drug_count AS DOUBLE)) AS mean, CAST(MIN(drug_count) AS DOUBLE) AS min, CAST(MEDIAN(CAST(drug_count AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(drug_count) AS DOUBLE) AS max, COUNT(*) - COUNT(drug_count) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'total_days_supply' AS variable, AVG(CAST(total_days_supply AS DOUBLE)) AS mean, CAST(MIN(total_days_supply) AS DOUBLE) AS min, CAST(MEDIAN(CAST(total_days_supply AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(total_days_supply) AS DOUBLE) AS max, COUNT(*) - COUNT(total_days_supply) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'total_quantity' AS variable, AVG(CAST(total_quantity AS DOUBLE)) AS mean, CAST(MIN(total_quantity) AS DOUBLE) AS min, CAST(MEDIAN(CAST(total_quantity AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(total_quantity) AS DOUBLE) AS max, COUNT(*) - COUNT(total_quantity) AS nmissing, 'double' AS eltype FROM features
UNION ALL
SELECT 'max_common_route' AS variable, AVG(CAST(max_common_route AS DOUBLE)) AS mean, CAST(MIN(max_common_route) AS DOUBLE) AS min, CAST(MEDIAN(CAST(max_common_route AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(max_common_route) AS DOUBLE) AS max, COUNT(*) - COUNT(max_common_route) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'max_measurement_value' AS variable, AVG(CAST(max_measurement_value AS DOUBLE)) AS mean, CAST(MIN(max_measurement_value) AS DOUBLE) AS min, CAST(MEDIAN(CAST(max_measurement_value AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(max_measurement_value) AS DOUBLE) AS max, COUNT(*) - COUNT(max_measurement_value) AS nmissing, 'double' AS eltype FROM features
UNION ALL
SELECT 'max_common_unit' AS variable, AVG(CAST(max_common_unit AS DOUBLE)) AS mean, CAST(MIN(max_common_unit) AS DOUBLE) AS min, CAST(MEDIAN(CAST(max_common_unit AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(max_common_unit) AS DOUBLE) AS max, COUNT(*) - COUNT(max_common_unit) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'procedure_count' AS variable, AVG(CAST(procedure_count AS DOUBLE)) AS mean, CAST(MIN(procedure_count) AS DOUBLE) AS min, CAST(MEDIAN(CAST(procedure_count AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(procedure_count) AS DOUBLE) AS max, COUNT(*) - COUNT(procedure_count) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'observation_count' AS variable, AVG(CAST(observation_count AS DOUBLE)) AS mean, CAST(MIN(observation_count) AS DOUBLE) AS min, CAST(MEDIAN(CAST(observation_count AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(observation_count) AS DOUBLE) AS max, COUNT(*) - COUNT(observation_count) AS nmissing, 'bigint' AS eltype FROM features
UNION ALL
SELECT 'max_observation_value' AS variable, AVG(CAST(max_observation_value AS DOUBLE)) AS mean, CAST(MIN(max_observation_value) AS DOUBLE) AS min, CAST(MEDIAN(CAST(max_observation_value AS DOUBLE)) AS DOUBLE) AS median, CAST(MAX(max_observation_value) AS DOUBLE) AS max, COUNT(*) - COUNT(max_observation_value) AS nmissing, 'double' AS eltype FROM features
