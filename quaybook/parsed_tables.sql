-- The ledger and the sheets with their text read. Every job's statement builds on these.
WITH
missing_tokens AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS token
),
stripped_texts AS (
    SELECT
        text,
        regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped,
        coalesce(text, '') IN (FROM missing_tokens) AS is_missing
    FROM (
        SELECT unnest([dokumenttype, landingsdato, rundvekt, forstehandsverdi]) AS text
        FROM landing_lines
        UNION
        SELECT unnest([month_name, y2018, y2019, y2020, y2021, y2022, y2023, y2024, y2025, totalt])
        FROM crosstab_rows
    )
),
split_texts AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(numeral AS DECIMAL(28, 6)) END
            FOR numeral IN [
                stripped,
                replace(replace(stripped, ' ', ''), ',', '.'),
                replace(regexp_replace(stripped, '[ \x{a0}\t\r\n]', '', 'g'), ',', '.')
            ]
        ] AS numerals,
        regexp_extract(
            stripped,
            '^(\d{4})-(\d\d?)-(\d\d?)(?:[T ]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['y', 'm', 'd', 'h', 'mi', 's', 'sign', 'offset_h', 'offset_mi']
        ) AS iso,
        regexp_extract(
            stripped,
            '^(\d\d?)\.(\d\d?)\.(\d{4})(?: ([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?)?()()()$',
            ['d', 'm', 'y', 'h', 'mi', 's', 'sign', 'offset_h', 'offset_mi']
        ) AS dotted,
        CASE WHEN iso['y'] <> '' THEN iso ELSE dotted END AS part
    FROM stripped_texts
),
readings AS MATERIALIZED (
    SELECT
        text,
        stripped,
        is_missing,
        numerals[1] AS code,
        CASE WHEN is_missing THEN 0 ELSE numerals[2] END AS strict,
        CASE WHEN is_missing OR stripped IN ('', '-', '.') THEN 0 ELSE numerals[3] END AS tolerant,
        CASE WHEN NOT is_missing AND stripped NOT IN ('', '.') THEN tolerant END AS figure,
        try_cast(
            nullif(part.y, '0000') || '-' || part.m || '-' || part.d || ' ' || lpad(part.h, 2, '0')
            || ':' || lpad(part.mi, 2, '0') || ':' || coalesce(nullif(part.s, ''), '00')
            AS TIMESTAMP
        ) - to_minutes(
            (part.sign || '0' || part.offset_h)::INT * 60
            + (part.sign || '0' || part.offset_mi)::INT
        ) AS instant,
        list_position([
            'januar', 'februar', 'mars', 'april', 'mai', 'juni', 'juli', 'august', 'september',
            'oktober', 'november', 'desember'
        ], lower(stripped)) AS month
    FROM split_texts
),
ledger AS (
    SELECT
        l.*,
        c.code,
        d.instant AS landed_at,
        d.instant::DATE AS landing_day,
        year(d.instant)::INT AS year,
        month(d.instant)::INT AS month,
        w.strict AS weight,
        v.strict AS value,
        w.is_missing AS weight_missing,
        v.is_missing AS value_missing,
        coalesce(c.code = 0, false) AND d.instant IS NOT NULL
            AND w.strict IS NOT NULL AND v.strict IS NOT NULL AS is_sale,
        row_number() OVER (
            PARTITION BY document_id, line_no ORDER BY version_no DESC, received_at DESC
        ) = 1 AS is_current
    FROM landing_lines l
    JOIN readings c ON c.text IS NOT DISTINCT FROM l.dokumenttype
    JOIN readings d ON d.text IS NOT DISTINCT FROM l.landingsdato
    JOIN readings w ON w.text IS NOT DISTINCT FROM l.rundvekt
    JOIN readings v ON v.text IS NOT DISTINCT FROM l.forstehandsverdi
),
sales AS (FROM ledger WHERE is_sale),
current_sales AS (FROM sales WHERE is_current),
monthly AS (
    SELECT year, month, sum(weight)::DOUBLE AS rundvekt_tonn,
        sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows
    FROM sales GROUP BY ALL
),
extract_monthly AS (
    SELECT extract_year, year, month, sum(weight)::DOUBLE AS rundvekt_tonn,
        sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows
    FROM sales GROUP BY ALL
),
cells AS (
    SELECT
        s.*,
        label.month,
        coalesce(lower(label.stripped) = 'totalt', false) AS is_total_row,
        coalesce(cell ILIKE '%rundvekt%', false) AS is_unit,
        c.stripped,
        c.is_missing,
        c.tolerant,
        c.figure,
        total.figure AS row_total
    FROM (
        SELECT sheet_id, row_no, receiver_id, origin, published_at, month_name, totalt,
            unnest(range(2018, 2026))::INT AS year,
            unnest([y2018, y2019, y2020, y2021, y2022, y2023, y2024, y2025]) AS cell
        FROM crosstab_rows
    ) s
    JOIN readings label ON label.text IS NOT DISTINCT FROM s.month_name
    JOIN readings c ON c.text IS NOT DISTINCT FROM s.cell
    JOIN readings total ON total.text IS NOT DISTINCT FROM s.totalt
),
kept_cells AS (FROM cells WHERE month IS NOT NULL AND NOT is_unit),
latest_figures AS (
    FROM cells
    WHERE month IS NOT NULL AND figure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY receiver_id, origin, year, month
        ORDER BY published_at DESC, sheet_id DESC, row_no DESC
    ) = 1
)
