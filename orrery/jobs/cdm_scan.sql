SELECT person_id, drug_concept_id, drug_exposure_start_date, days_supply, quantity, route_concept_id
FROM drug_exposure
