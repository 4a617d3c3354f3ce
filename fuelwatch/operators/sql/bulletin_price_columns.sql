-- Country price columns of each workbook sheet; the tax kind comes from the sheet.
WITH cols AS (
    SELECT source_path, sheet, col_idx,
           regexp_extract(text_value, '^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)$', 1) AS country,
           CASE regexp_extract(text_value, '_(euro95|diesel)$', 1)
                WHEN 'euro95' THEN 'g95' ELSE 'diesel' END AS category,
           CASE sheet WHEN 'Prices with taxes' THEN 'with_tax' ELSE 'wo_tax' END AS price_kind
    FROM bulletin_cells
    WHERE sheet IN ('Prices with taxes', 'Prices wo taxes') AND row_idx = 0 AND cell_type = 's'
      AND regexp_full_match(text_value, '[A-Z]{2}_price_(with|wo)_tax_(euro95|diesel)')
), weeks AS (
    SELECT source_path, sheet, row_idx, CAST(date_value AS DATE) AS week
    FROM bulletin_cells
    WHERE sheet IN ('Prices with taxes', 'Prices wo taxes') AND col_idx = 0 AND row_idx >= 3
      AND cell_type = 'd'
), cells AS (
    SELECT c.source_path, c.sheet, c.row_idx, c.col_idx, c.num_value, k.country, k.category,
           k.price_kind, w.week,
           CAST(CAST(round_even(CAST(CAST(c.num_value AS VARCHAR) AS DECIMAL(38, 12)), 0)
                     AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS price_per_litre
    FROM bulletin_cells c
    JOIN cols k USING (source_path, sheet, col_idx)
    JOIN weeks w USING (source_path, sheet, row_idx)
    WHERE c.cell_type = 'n' AND c.row_idx >= 3
), records AS (
    SELECT CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
           source_path, country, category, week, price_kind,
           arg_max(price_per_litre, row_idx * 100000 + col_idx) AS price_per_litre
    FROM cells GROUP BY ALL
), merged AS (
    SELECT drop_date, country, category, week,
           max(price_per_litre) FILTER (WHERE price_kind = 'with_tax') AS with_tax,
           max(price_per_litre) FILTER (WHERE price_kind = 'wo_tax') AS wo_tax
    FROM records GROUP BY ALL
)
SELECT source_path, sheet, col_idx, country, category, price_kind FROM cols
