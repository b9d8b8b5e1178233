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
done AS (SELECT 1)
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date
FROM condition_occurrence
WHERE condition_concept_id IN (
    SELECT concept_id FROM expanded WHERE definition = 'definitions/target_pressure.json' AND codeset_id = 0)
