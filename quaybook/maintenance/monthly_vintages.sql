WITH cutoffs AS (
    SELECT *, make_date(year, month, 1) + to_months(age + 1) AS cutoff
    FROM (SELECT year, month, unnest(range(13))::INT AS age FROM monthly)
),
known AS (
    SELECT DISTINCT year, month, age, document_id, line_no, weight
    FROM cutoffs JOIN sales s USING (year, month)
    WHERE received_at < cutoff AND NOT EXISTS (
        FROM landing_lines newer
        WHERE newer.document_id = s.document_id AND newer.line_no = s.line_no
            AND newer.received_at < cutoff
            AND (newer.version_no, newer.received_at) > (s.version_no, s.received_at)
    )
)
SELECT year, month, age, coalesce(sum(weight), 0)::DOUBLE AS rundvekt_tonn, count(weight) AS rows
FROM cutoffs LEFT JOIN known USING (year, month, age)
GROUP BY ALL
