"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from compare import diff_rows, duckdb_rows
from fuelwatch import jobs
from fuelwatch.reference_sql import reference_sql, reference_sql_names
from fuelwatch.sources.archive import InvalidArchiveError


def _lacks_station_list(tables_dir: str) -> bool:
    sql = (f"SELECT count(*) FROM read_parquet('{tables_dir}/raw_files.parquet') "
           "WHERE regexp_full_match(path, 'raw/[^/]+/fuel_es\\.json\\.gz') "
           "AND NOT coalesce(list_contains(content_keys, 'ListaEESSPrecio'), false)")
    return duckdb.connect().execute(sql).fetchall()[0][0] > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    tables_dir = f"{data_dir}/{scale}"
    if name == "station_feed_scan" and _lacks_station_list(tables_dir):
        with pytest.raises(InvalidArchiveError):
            jobs.station_feed_scan(spark, tables_dir)
        return
    df = getattr(jobs, name)(spark, tables_dir)
    rows = df.collect()
    columns, reference = duckdb_rows(tables_dir, reference_sql(name))
    assert diff_rows(rows, df.columns, reference, columns) == ""
