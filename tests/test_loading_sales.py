"""Sales files without an upload time, and loads in which no line is accepted."""

from __future__ import annotations

from datetime import date

from stockflow.plans import jobs
from stockflow.sources.tables import SCHEMAS, read_csv, read_table, write_csv

HEADER = "inventory_id,item,store,brand,sales_quantity,sales_price,sales_total,sales_date"


def test_sales_without_upload_time(spark, tmp_path):
    """Made-up lines of eight columns load with a null upload time."""
    (tmp_path / "store_sales.csv").write_text(f"{HEADER}\nA_1,A,1,1,2,3.5,7.0,2025-01-02\n")
    sales = read_table(spark, str(tmp_path), "store_sales", "csv")
    assert sales.columns == SCHEMAS["store_sales"].fieldNames()
    row = sales.first()
    assert (row.inventory_id, row.sales_quantity, row.sales_total, row.recorded_at) == ("A_1", 2, 7.0, None)


def test_no_accepted_line(spark, tmp_path):
    """Made-up lines without a position are all rejected, which leaves an empty table."""
    rows = [(None, "A", 1, 1, 2, 3.5, 7.0, None, None)]
    spark.createDataFrame(rows, SCHEMAS["store_sales"]).write.parquet(str(tmp_path / "store_sales.parquet"))
    for _ in range(2):  # the second call reads the finished table
        sales = jobs.ingest_store_sales(spark, str(tmp_path))
        assert sales.columns == SCHEMAS["store_sales"].fieldNames()
        assert sales.count() == 0


def test_quoted_text_comes_back_unchanged(spark, tmp_path):
    """Made-up item codes with quotes, commas, line breaks and outer blanks."""
    codes = ['say "hi" x', "a,b", "two\nlines", ' "blank" ', "", '"', "back\\slash"]
    rows = [(f"P_{i}", code, 1, None, 1, 2.0, 2.0, date(2025, 3, 3), None) for i, code in enumerate(codes)]
    table = spark.createDataFrame(rows, SCHEMAS["store_sales"])
    write_csv(table.drop("recorded_at"), str(tmp_path / "sales.csv"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "sales.csv"), "store_sales").collect()) == rows
