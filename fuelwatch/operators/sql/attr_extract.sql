-- Country, province and brand of every product.
SELECT id, external_id, attrs.country AS country, attrs.province AS province, attrs.brand AS brand FROM product_catalog
