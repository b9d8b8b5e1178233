SELECT person_id, year_of_birth, gender_concept_id FROM person ORDER BY person_id LIMIT 20
