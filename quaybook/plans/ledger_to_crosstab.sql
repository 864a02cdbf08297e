WITH grid AS (
    SELECT species_code, unnest(range(1, 13)) AS month, unnest([
        'januar', 'februar', 'mars', 'april', 'mai', 'juni', 'juli', 'august', 'september',
        'oktober', 'november', 'desember'
    ]) AS month_name
    FROM (SELECT DISTINCT species_code FROM sales)
)
SELECT month_name, g.species_code,
    (sum(weight) FILTER (year = 2018))::DOUBLE AS y2018,
    (sum(weight) FILTER (year = 2019))::DOUBLE AS y2019,
    (sum(weight) FILTER (year = 2020))::DOUBLE AS y2020,
    (sum(weight) FILTER (year = 2021))::DOUBLE AS y2021,
    (sum(weight) FILTER (year = 2022))::DOUBLE AS y2022,
    (sum(weight) FILTER (year = 2023))::DOUBLE AS y2023,
    (sum(weight) FILTER (year = 2024))::DOUBLE AS y2024,
    (sum(weight) FILTER (year = 2025))::DOUBLE AS y2025,
    (sum(weight) FILTER (year NOT BETWEEN 2018 AND 2025))::DOUBLE AS other_years,
    sum(weight)::DOUBLE AS totalt
FROM grid g
LEFT JOIN sales s ON s.month = g.month AND s.species_code IS NOT DISTINCT FROM g.species_code
GROUP BY ALL
