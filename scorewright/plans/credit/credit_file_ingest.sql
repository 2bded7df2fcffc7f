WITH cells AS (
    SELECT line_id, file_name, raw_line, place,
           nullif(nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'NA') AS field
    FROM (
        SELECT *, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raws
            FROM credit_file_lines
            WHERE raw_line <> '' AND NOT starts_with(raw_line, 'row_id,')
        )
    )
),
checked AS (
    SELECT line_id, file_name,
           CASE WHEN count(*) <> 12 OR NOT regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))*')
                THEN 'bad_shape'
                WHEN count(*) FILTER (place = 1 AND regexp_full_match(field, '[0-9]{1,18}')) = 0
                THEN 'bad_id'
                WHEN bool_or(place = 2 AND field NOT IN ('0', '1'))
                  OR bool_or(place BETWEEN 3 AND 10 AND NOT (
                         regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                         AND (field IS NULL OR coalesce(isfinite(try_cast(field AS DOUBLE)), false))))
                THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN list(field ORDER BY place) END AS fields
    FROM cells
    GROUP BY line_id, file_name, raw_line
)
SELECT line_id, file_name, status,
       fields[1]::BIGINT AS row_id,
       fields[2]::INT AS target,
       fields[3]::DOUBLE AS utilization,
       fields[4]::DOUBLE AS age,
       fields[5]::DOUBLE AS late_payments,
       fields[6]::DOUBLE AS debt_ratio,
       fields[7]::DOUBLE AS monthly_income,
       fields[8]::DOUBLE AS open_lines,
       fields[9]::DOUBLE AS dependents,
       fields[10]::DOUBLE AS guarantees,
       fields[11] AS housing,
       fields[12] AS occupation
FROM checked
