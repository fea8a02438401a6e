"""Schemas, loaders and writers for the stock tables.

Every table is read with its declared schema, never an inferred one, so a
file with a missing or retyped column fails at the scan instead of producing
wrong numbers downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _DT, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stock_opening": _schema(
        ("inventory_id", _S), ("item", _S), ("store", _I), ("brand", _I),
        ("onhand", _I), ("price", _D), ("start_date", _DT),
    ),
    "stock_closing": _schema(
        ("inventory_id", _S), ("item", _S), ("store", _I), ("brand", _I),
        ("onhand", _I), ("price", _D), ("end_date", _DT),
    ),
    "purchase_orders": _schema(
        ("inventory_id", _S), ("item", _S), ("store", _I), ("brand", _I),
        ("vendor_number", _I), ("vendor_name", _S), ("po_number", _L),
        ("po_date", _DT), ("receiving_date", _DT), ("invoice_date", _DT),
        ("pay_date", _DT), ("purchase_price", _D), ("quantity", _I),
        ("pay_amount", _D),
    ),
    "deliveries": _schema(
        ("delivery_id", _L), ("vendor_number", _I), ("po_number", _L),
        ("inventory_id", _S), ("delivery_date", _DT), ("quantity", _I),
    ),
    "store_sales": _schema(
        ("inventory_id", _S), ("item", _S), ("store", _I), ("brand", _I),
        ("sales_quantity", _I), ("sales_price", _D), ("sales_total", _D),
        ("sales_date", _DT), ("recorded_at", _TS),
    ),
    "daily_demand": _schema(("inventory_id", _S), ("demand_date", _DT), ("quantity", _I)),
    "item_catalog": _schema(
        ("item", _S), ("brand", _I), ("sales_price", _D), ("mean_demand", _D),
        ("description", _S),
    ),
    "vendor_stores": _schema(("vendor_number", _I), ("store", _I), ("planned_lead_time", _I)),
    "vendor_brands": _schema(("vendor_number", _I), ("brand", _I)),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under a folder: ``<base>/<name>.<fmt>``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under ``base`` with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, name)
    raise ValueError(f"unsupported format {fmt!r}")


# Dates and timestamps in comma-separated files; timestamps keep microseconds and the UTC offset.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a comma-separated file with a header row, by column position.

    Columns are bound by position to the declared schema, as a bulk loader
    would. A value that does not parse fails the read (FAILFAST). Sales files
    may lack the last column, ``recorded_at``, which is then null.

    Quotes inside quoted text are doubled. Large files are split over tasks unless
    quoted text runs over a line break, which shows in a line with an odd number of
    quotes; then each file is read by one task.
    """
    broken_text = not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    schema = SCHEMAS[name]
    if name == "store_sales" and len(spark.read.option("header", True).csv(path).columns) == len(schema) - 1:
        schema = T.StructType(schema.fields[:-1])
    lines = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "\\N")
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", broken_text)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = SCHEMAS[name].fields[len(schema) :]
    return lines.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else lines


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as comma-separated files with a header and no index column.

    Values keep their leading and trailing spaces, and timestamps their
    microseconds, so a read with :func:`read_csv` gives the same rows.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "\\N")
        .option("escape", '"')
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


@dataclass(frozen=True)
class StockTables:
    """The input tables of one analysis. Any table a job does not read may be None."""

    opening: DataFrame | None = None
    closing: DataFrame | None = None
    purchases: DataFrame | None = None
    sales: DataFrame | None = None
    demand: DataFrame | None = None
    items: DataFrame | None = None
    vendor_stores: DataFrame | None = None
    vendor_brands: DataFrame | None = None
    deliveries: DataFrame | None = None


_FIELD_OF = {
    "stock_opening": "opening",
    "stock_closing": "closing",
    "purchase_orders": "purchases",
    "store_sales": "sales",
    "daily_demand": "demand",
    "item_catalog": "items",
    "vendor_stores": "vendor_stores",
    "vendor_brands": "vendor_brands",
    "deliveries": "deliveries",
}


def load_tables(
    spark: SparkSession, base: str, names: tuple[str, ...] | None = None, fmt: str = "parquet"
) -> StockTables:
    """Read the named tables (all by default) from one folder."""
    wanted = names or TABLE_NAMES
    frames = {_FIELD_OF[n]: read_table(spark, base, n, fmt) for n in wanted}
    return StockTables(**frames)
