WITH RECURSIVE above AS (
    SELECT species_code AS member, species_code, species_name, parent_code FROM species
    UNION
    SELECT member, s.species_code, s.species_name, s.parent_code
    FROM above a JOIN species s ON s.species_code = a.parent_code
)
SELECT a.species_code, year, species_name, sum(weight)::DOUBLE AS rundvekt_tonn,
    sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows,
    count(DISTINCT member) AS member_codes
FROM sales s JOIN above a ON a.member = s.species_code
GROUP BY ALL
