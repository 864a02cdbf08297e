WITH dotted AS (
    SELECT receiver_id,
        regexp_extract(stripped, '(?s)^(\d\d?)\.(\d\d?)\.(\d{4})(?: .*)?$', ['a', 'b', 'y']) AS p
    FROM landing_lines JOIN readings ON text = landingsdato
),
tried AS (
    SELECT *,
        try_cast(nullif(p.y, '0000') || '-' || p.b || '-' || p.a AS DATE) IS NOT NULL AS day_first,
        try_cast(nullif(p.y, '0000') || '-' || p.a || '-' || p.b AS DATE) IS NOT NULL AS month_first
    FROM dotted
)
SELECT receiver_id, count(*) AS dotted_rows,
    count(*) FILTER (day_first AND NOT month_first) AS day_first_only,
    count(*) FILTER (month_first AND NOT day_first) AS month_first_only,
    count(*) FILTER (day_first AND month_first AND p.a::INT <> p.b::INT) AS ambiguous,
    CASE sign(day_first_only - month_first_only)
        WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'unknown' END AS verdict
FROM tried
WHERE p.y <> ''
GROUP BY receiver_id
