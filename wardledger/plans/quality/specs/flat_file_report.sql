WITH records AS (SELECT * FROM {{flat_record_fields}}),
cells AS (
    SELECT file_name, unnest(field_names) AS column_name, unnest(fields) AS cell
    FROM records
    WHERE fields IS NOT NULL
),
findings(file_name, metric, column_name) AS (
    SELECT file_name, if(fields IS NULL, 'unreadable', 'rows'), NULL FROM records
    UNION ALL
    SELECT file_name, 'nulls', column_name FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT file_name, 'negative', column_name FROM cells
    WHERE column_name = 'amount_charged'
      AND regexp_full_match(cell, '-[0-9]+(\.[0-9]+)?') AND trim(cell, '-0.') <> ''
    UNION ALL
    SELECT file_name, 'placeholder', column_name FROM cells
    WHERE column_name = 'amount_charged' AND cell = '99999.99'
),
counted AS (
    SELECT *, count(*) AS total,
           sum(count(*)) FILTER (metric = 'rows') OVER (PARTITION BY file_name) AS readable
    FROM findings
    GROUP BY file_name, metric, column_name
)
SELECT * EXCLUDE (readable),
       if(metric = 'nulls', round_even(1000 * total / readable, 0)::BIGINT * 0.1, NULL)
           ::DECIMAL(20, 1)
           AS pct
FROM counted
