WITH cells AS (
    SELECT file_name, unnest(field_names) AS column_name, unnest(fields) AS cell
    FROM {{flat_record_fields}}
    WHERE fields IS NOT NULL
)
SELECT file_name, column_name, count(cell) AS num_values,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM cells
GROUP BY file_name, column_name
