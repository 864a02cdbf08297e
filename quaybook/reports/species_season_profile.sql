WITH progress AS (
    SELECT species_code, year, month, landing_day,
        sum(weight) OVER (PARTITION BY species_code, year ORDER BY landing_day) AS so_far,
        sum(weight) OVER (PARTITION BY species_code, year, month) AS in_month,
        sum(weight) OVER (PARTITION BY species_code, year) AS in_year
    FROM sales
    WHERE species_code IS NOT NULL AND weight > 0
)
SELECT species_code, year, max(in_year)::DOUBLE AS rundvekt_tonn,
    first(month ORDER BY in_month DESC, month) AS peak_month,
    max(in_month)::DOUBLE / max(in_year)::DOUBLE AS peak_share,
    min(landing_day) FILTER (so_far * 10 >= in_year) AS season_start,
    min(landing_day) FILTER (so_far * 2 >= in_year) AS season_middle,
    min(landing_day) FILTER (so_far * 10 >= in_year * 9) AS season_end
FROM progress
GROUP BY ALL
