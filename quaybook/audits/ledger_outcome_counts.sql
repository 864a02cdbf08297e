SELECT extract_year,
    CASE
        WHEN code IS NULL THEN 'bad_code'
        WHEN code <> 0 THEN 'other_document'
        WHEN landed_at IS NULL THEN 'bad_date'
        WHEN weight IS NULL THEN 'bad_weight'
        WHEN value IS NULL THEN 'bad_value'
        WHEN year <> extract_year THEN 'kept_other_year'
        ELSE 'kept'
    END AS outcome,
    count(*) AS rows,
    count(DISTINCT document_id) AS documents,
    count(*) FILTER (weight_missing) AS missing_weights,
    count(*) FILTER (value_missing) AS missing_values
FROM ledger
GROUP BY ALL
