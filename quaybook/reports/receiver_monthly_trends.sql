WITH months AS (
    SELECT receiver_id, year * 12 + month - 1 AS month_no, sum(weight) AS weight
    FROM sales
    WHERE receiver_id IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT receiver_id, month_no, (month_no // 12)::INT AS year, coalesce(weight, 0) AS weight
    FROM (
        SELECT receiver_id, unnest(range(min(month_no), max(month_no) + 1)) AS month_no
        FROM months GROUP BY receiver_id
    )
    LEFT JOIN months USING (receiver_id, month_no)
)
SELECT receiver_id, year, (month_no % 12 + 1)::INT AS month, weight::DOUBLE AS rundvekt_tonn,
    (sum(weight) OVER (PARTITION BY receiver_id, year ORDER BY month_no))::DOUBLE AS year_to_date,
    CASE WHEN row_number() OVER own >= 12
        THEN (sum(weight) OVER (own ROWS 11 PRECEDING))::DOUBLE END AS rolling_year,
    (lag(weight, 12) OVER own)::DOUBLE AS year_before,
    CASE WHEN year_before > 0
        THEN (weight - lag(weight, 12) OVER own)::DOUBLE / year_before END AS growth
FROM series
WINDOW own AS (PARTITION BY receiver_id ORDER BY month_no)
