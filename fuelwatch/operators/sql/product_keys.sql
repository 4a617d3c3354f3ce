-- Product keys split into owner and fuel, with the expected title.
WITH k AS (
    SELECT p.id, s.name AS source, p.external_id, p.title,
           split_part(p.external_id, ':', 1) AS owner,
           CASE WHEN strpos(p.external_id, ':') > 0
                THEN substr(p.external_id, strpos(p.external_id, ':') + 1) END AS fuel,
           p.attrs
    FROM product_catalog p LEFT JOIN feed_sources s ON s.id = p.source_id
)
SELECT id, source, external_id, owner, fuel,
       CASE WHEN source = 'fuel_es' THEN attrs.brand || ' — ' || attrs.municipality || ' (' || fuel || ')'
            WHEN source = 'eu_bulletin' THEN attrs.country || ' — ' ||
                 CASE fuel WHEN 'g95' THEN 'Euro-super 95' WHEN 'diesel' THEN 'Automotive diesel' END
       END AS expected_title,
       coalesce(title = expected_title, false) AS title_ok
FROM k
