"""Every table survives a write to comma-separated files and a read back, and the
loaders give the same clean tables from either format."""

from __future__ import annotations

import pytest

from stockflow.plans import jobs
from stockflow.sources.tables import TABLE_NAMES, read_table, write_csv


@pytest.fixture(scope="module")
def both_formats(spark, data_root, tmp_path_factory):
    """The table set with nulls and repeated rows, plus a copy of it as CSV folders."""
    source = f"{data_root}/odd"
    copy = str(tmp_path_factory.mktemp("csv-copy"))
    for name in TABLE_NAMES:
        write_csv(read_table(spark, source, name), f"{copy}/{name}.csv")
    return source, copy


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_table_round_trip(spark, both_formats, name):
    source, copy = both_formats
    original = read_table(spark, source, name)
    again = read_table(spark, copy, name, fmt="csv")
    assert again.schema == original.schema
    assert original.exceptAll(again).count() == 0
    assert again.exceptAll(original).count() == 0


@pytest.mark.parametrize("job", ["ingest_purchase_orders", "ingest_store_sales", "ingest_stock_snapshots"])
def test_loaders_agree_across_formats(spark, both_formats, job):
    source, copy = both_formats
    from_parquet = getattr(jobs, job)(spark, source)
    from_csv = getattr(jobs, job)(spark, copy, fmt="csv")
    assert from_parquet.exceptAll(from_csv).count() == 0
    assert from_csv.exceptAll(from_parquet).count() == 0
