WITH events AS (
    SELECT 'visit_occurrence' AS table_name, visit_occurrence_id AS id, person_id, visit_concept_id AS concept_id, visit_start_date AS s, visit_end_date AS e FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence', condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_end_date FROM condition_occurrence
    UNION ALL SELECT 'drug_exposure', drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date, drug_exposure_end_date FROM drug_exposure
    UNION ALL SELECT 'measurement', measurement_id, person_id, measurement_concept_id, measurement_date, NULL FROM measurement
    UNION ALL SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date, NULL FROM procedure_occurrence
    UNION ALL SELECT 'observation', observation_id, person_id, observation_concept_id, observation_date, NULL FROM observation
)
SELECT table_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(DISTINCT id) AS n_repeated,
       COUNT(*) FILTER (person_id NOT IN (SELECT person_id FROM person)) AS n_unknown_person,
       COUNT(*) FILTER (NOT EXISTS (
           SELECT 1 FROM observation_period p
           WHERE p.person_id = events.person_id AND events.s BETWEEN p.observation_period_start_date AND p.observation_period_end_date
       )) AS n_outside_observation,
       COUNT(*) FILTER (concept_id = 0) AS n_unmapped,
       CASE WHEN table_name <> 'visit_occurrence' THEN COUNT(*) FILTER (
           concept_id <> 0 AND concept_id NOT IN (SELECT descendant_concept_id FROM concept_ancestor)) END AS n_outside_hierarchy,
       CASE WHEN table_name IN ('visit_occurrence', 'condition_occurrence', 'drug_exposure') THEN COUNT(*) FILTER (e < s) END AS n_end_before_start
FROM events
GROUP BY table_name
