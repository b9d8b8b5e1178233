WITH iv AS (
    SELECT person_id, drug_concept_id, drug_exposure_start_date AS s,
           CASE WHEN drug_exposure_end_date IS NULL OR drug_exposure_end_date < drug_exposure_start_date
                THEN drug_exposure_start_date ELSE drug_exposure_end_date END AS e
    FROM drug_exposure
),
marked AS (
    SELECT *, MAX(e) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM iv
),
numbered AS (
    SELECT *, SUM(CASE WHEN prev_end IS NULL OR s > prev_end + 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS era
    FROM marked
)
SELECT person_id, drug_concept_id, MIN(s) AS era_start, MAX(e) AS era_end, COUNT(*) AS n_rows
FROM numbered GROUP BY person_id, drug_concept_id, era
