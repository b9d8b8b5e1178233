WITH records AS (
    SELECT 'condition' AS domain, condition_occurrence_id AS id, person_id, condition_concept_id AS concept_id FROM condition_occurrence
    UNION SELECT 'drug', drug_exposure_id, person_id, drug_concept_id FROM drug_exposure
    UNION SELECT 'measurement', measurement_id, person_id, measurement_concept_id FROM measurement
    UNION SELECT 'procedure', procedure_occurrence_id, person_id, procedure_concept_id FROM procedure_occurrence
    UNION SELECT 'observation', observation_id, person_id, observation_concept_id FROM observation
),
reached AS (
    SELECT domain, id, person_id, concept_id, true AS own FROM records
    UNION ALL
    SELECT r.domain, r.id, r.person_id, ca.ancestor_concept_id, false
    FROM records r JOIN concept_ancestor ca ON ca.descendant_concept_id = r.concept_id
)
SELECT domain, CAST(concept_id AS BIGINT) AS concept_id,
       COUNT(DISTINCT id) FILTER (own) AS n_records, COUNT(DISTINCT person_id) FILTER (own) AS n_persons,
       COUNT(DISTINCT id) AS n_records_below, COUNT(DISTINCT person_id) AS n_persons_below
FROM reached
WHERE concept_id IS NOT NULL
GROUP BY domain, concept_id
