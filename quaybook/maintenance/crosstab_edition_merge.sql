SELECT receiver_id, origin, year, month,
    last(figure ORDER BY published_at, cells.sheet_id, row_no)::DOUBLE AS rundvekt_tonn,
    last(cells.sheet_id ORDER BY published_at, cells.sheet_id, row_no) AS sheet_id,
    first(figure ORDER BY published_at, cells.sheet_id, row_no)::DOUBLE AS first_figure,
    count(DISTINCT cells.sheet_id) AS editions
FROM cells
WHERE month IS NOT NULL AND figure IS NOT NULL
GROUP BY ALL
