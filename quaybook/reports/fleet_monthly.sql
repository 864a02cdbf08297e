WITH entries AS (
    FROM vessel_register
    WHERE valid_from IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY vessel_id, valid_from)
)
SELECT year, month,
    CASE
        WHEN regexp_full_match(flag, '[\t-\r\x{85}\pZ]*[Nn][Oo][\t-\r\x{85}\pZ]*') THEN 'domestic'
        WHEN regexp_matches(flag, '[^\t-\r\x{85}\pZ]') THEN 'foreign'
        ELSE 'unknown'
    END AS origin,
    CASE
        WHEN length_m IS NULL OR NOT isfinite(length_m) OR length_m <= 0 THEN 'unknown'
        WHEN length_m < 15 THEN 'small'
        WHEN length_m < 28 THEN 'medium'
        ELSE 'large'
    END AS length_group,
    sum(weight)::DOUBLE AS rundvekt_tonn, sum(value)::DOUBLE AS forstehandsverdi_nok,
    count(*) AS rows
FROM sales s ASOF LEFT JOIN entries e ON s.vessel_id = e.vessel_id AND landing_day >= valid_from
GROUP BY ALL
