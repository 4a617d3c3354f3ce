-- Violations of the warehouse rules in the stored tables, per table and rule.
WITH src AS (SELECT * FROM feed_sources), prod AS (SELECT * FROM product_catalog),
snap AS (SELECT * FROM price_history), runs AS (SELECT * FROM load_runs)
SELECT * FROM (VALUES
  ('sources', 'pk_id', (SELECT count(*) FROM src WHERE id IS NULL OR id IN (SELECT id FROM src GROUP BY id HAVING count(*) > 1))),
  ('sources', 'not_null', (SELECT count(*) FROM src WHERE id IS NULL OR name IS NULL OR kind IS NULL OR base_url IS NULL)),
  ('sources', 'unique_name', (SELECT count(*) FROM src WHERE name IN (SELECT name FROM src GROUP BY name HAVING count(*) > 1))),
  ('sources', 'len_name', (SELECT count(*) FROM src WHERE length(name) > 100)),
  ('sources', 'len_kind', (SELECT count(*) FROM src WHERE length(kind) > 10)),
  ('sources', 'len_base_url', (SELECT count(*) FROM src WHERE length(base_url) > 500)),
  ('products', 'pk_id', (SELECT count(*) FROM prod WHERE id IS NULL OR id IN (SELECT id FROM prod GROUP BY id HAVING count(*) > 1))),
  ('products', 'not_null', (SELECT count(*) FROM prod WHERE id IS NULL OR source_id IS NULL OR external_id IS NULL OR title IS NULL OR category IS NULL OR attrs IS NULL OR first_seen_at IS NULL)),
  ('products', 'unique_source_external_id', (SELECT count(*) FROM prod p JOIN (SELECT source_id, external_id FROM prod GROUP BY ALL HAVING count(*) > 1) d USING (source_id, external_id))),
  ('products', 'fk_source', (SELECT count(*) FROM prod WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM src WHERE id IS NOT NULL))),
  ('products', 'len_external_id', (SELECT count(*) FROM prod WHERE length(external_id) > 100)),
  ('products', 'len_category', (SELECT count(*) FROM prod WHERE length(category) > 50)),
  ('products', 'len_url', (SELECT count(*) FROM prod WHERE length(url) > 500)),
  ('price_snapshots', 'pk_id', (SELECT count(*) FROM snap WHERE id IS NULL OR id IN (SELECT id FROM snap GROUP BY id HAVING count(*) > 1))),
  ('price_snapshots', 'not_null', (SELECT count(*) FROM snap WHERE id IS NULL OR product_id IS NULL OR collected_at IS NULL OR price_eur IS NULL OR is_available IS NULL)),
  ('price_snapshots', 'unique_product_date', (SELECT count(*) FROM snap s JOIN (SELECT product_id, collected_at FROM snap GROUP BY ALL HAVING count(*) > 1) d USING (product_id, collected_at))),
  ('price_snapshots', 'fk_product', (SELECT count(*) FROM snap WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM prod WHERE id IS NOT NULL))),
  ('runs', 'pk_id', (SELECT count(*) FROM runs WHERE id IS NULL OR id IN (SELECT id FROM runs GROUP BY id HAVING count(*) > 1))),
  ('runs', 'not_null', (SELECT count(*) FROM runs WHERE id IS NULL OR source_id IS NULL OR started_at IS NULL OR items_ok IS NULL OR items_failed IS NULL OR status IS NULL OR drop_date IS NULL)),
  ('runs', 'fk_source', (SELECT count(*) FROM runs WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM src WHERE id IS NOT NULL))),
  ('runs', 'len_status', (SELECT count(*) FROM runs WHERE length(status) > 20))
) AS t(table_name, rule, violations)
