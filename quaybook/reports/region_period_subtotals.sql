WITH lines AS (
    SELECT year, month, weight, value, vessel_id, coalesce(nullif(lower(
        regexp_replace(region_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    ), ''), 'ukjent') AS region_name
    FROM sales LEFT JOIN receivers USING (receiver_id)
)
SELECT
    CASE grouping(region_name, year, month)
        WHEN 0 THEN 'region_month' WHEN 1 THEN 'region_year' WHEN 3 THEN 'region'
        WHEN 5 THEN 'year' ELSE 'all'
    END AS level,
    region_name, year, month, sum(weight)::DOUBLE AS rundvekt_tonn,
    sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows,
    count(DISTINCT vessel_id) AS vessels
FROM lines
GROUP BY GROUPING SETS ((region_name, year, month), (region_name, year), (region_name), (year), ())
HAVING count(*) > 0
