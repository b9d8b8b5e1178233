SELECT 'person' AS table_name, COUNT(*) AS n_rows FROM person
UNION ALL
SELECT 'observation_period' AS table_name, COUNT(*) AS n_rows FROM observation_period
UNION ALL
SELECT 'visit_occurrence' AS table_name, COUNT(*) AS n_rows FROM visit_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, COUNT(*) AS n_rows FROM condition_occurrence
UNION ALL
SELECT 'drug_exposure' AS table_name, COUNT(*) AS n_rows FROM drug_exposure
UNION ALL
SELECT 'measurement' AS table_name, COUNT(*) AS n_rows FROM measurement
UNION ALL
SELECT 'procedure_occurrence' AS table_name, COUNT(*) AS n_rows FROM procedure_occurrence
UNION ALL
SELECT 'observation' AS table_name, COUNT(*) AS n_rows FROM observation
UNION ALL
SELECT 'concept_ancestor' AS table_name, COUNT(*) AS n_rows FROM concept_ancestor
