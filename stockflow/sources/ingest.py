"""Loading raw extracts: validate each line, set rejects aside, publish clean tables.

Every loader reads with the table's declared schema, tags each line with
the first rule it breaks (or none), writes the rejected lines with their
reason to a quarantine table, drops exact repeats of the accepted lines
and writes the clean table. Both writes go to the caller's workspace, so
a rerun over unchanged input reads the finished tables back and returns
the same rows.

Validation is one projection over the scan and the repeat check is one
hash aggregation over all columns after one shuffle by all of them, whatever
the skew of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions import distinct_rows
from stockflow.functions.text import clean_vendor_name
from stockflow.sources.tables import CSV_DATE_FORMAT, CSV_TIMESTAMP_FORMAT, SCHEMAS, read_table, table_path

REASON = "reject_reason"
CORRUPT = "_corrupt_record"


def reject_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL.

    A condition that evaluates to NULL (a NULL operand) does not count as
    broken; NULL checks come first in the rule lists for that reason.
    """
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules], F.lit(None).cast("string"))


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract with its declared schema, keeping unparseable lines.

    Parquet files carry their types, so a file that does not match the
    schema fails the scan. Comma-separated files are read PERMISSIVE: a
    line with a value that does not parse gets its raw text in
    ``_corrupt_record`` and is rejected by the loader.
    """
    if fmt == "parquet":
        return read_table(spark, folder, name).withColumn(CORRUPT, F.lit(None).cast("string"))
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    # A new schema: StructType.add would change the shared declared schema in place.
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(CORRUPT, T.StringType(), True)])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", "\\N")
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(table_path(folder, name, "csv"))
    )


def split_lines(raw: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected lines with ``reject_reason``) of a raw extract."""
    unparsed = [("unparseable", F.col(CORRUPT).isNotNull())] if CORRUPT in raw.columns else []
    tagged = raw.withColumn(REASON, reject_reason([*unparsed, *rules]))
    data_columns = [c for c in raw.columns if c != CORRUPT]
    accepted = tagged.where(F.col(REASON).isNull()).select(*data_columns)
    rejected = tagged.where(F.col(REASON).isNotNull())
    return accepted, rejected


def purchase_order_rules() -> list[tuple[str, Column]]:
    """Rules an order line must pass, in the order they are checked."""
    c = F.col
    required = ["inventory_id", "store", "vendor_number", "po_date", "quantity", "purchase_price"]
    return [
        *[(f"missing {name}", c(name).isNull()) for name in required],
        ("quantity below 1", c("quantity") < 1),
        ("negative purchase price", c("purchase_price") < 0),
        ("received before ordered", c("receiving_date").isNotNull() & (c("receiving_date") < c("po_date"))),
    ]


def clean_purchase_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct accepted order lines with normalized vendor names, rejected lines)."""
    accepted, rejected = split_lines(raw, purchase_order_rules())
    clean = distinct_rows(accepted).withColumn("vendor_name", clean_vendor_name(F.col("vendor_name")))
    return clean, rejected


def store_sales_rules(first_day: Column | None = None, last_day: Column | None = None) -> list[tuple[str, Column]]:
    """Rules a till line must pass; the period check applies when both bounds are given."""
    c = F.col
    rules = [
        *[(f"missing {name}", c(name).isNull()) for name in ("inventory_id", "sales_quantity", "sales_total", "sales_date")],
        ("quantity below 1", c("sales_quantity") < 1),
    ]
    if first_day is not None and last_day is not None:
        rules.append(("outside the period", (c("sales_date") < first_day) | (c("sales_date") > last_day)))
    return rules


def clean_store_sales(
    raw: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """(distinct accepted till lines, rejected lines).

    Lines outside ``first_day`` .. ``last_day`` are rejected when both are
    given; the bounds enter the plan as literals.
    """
    bounded = first_day is not None and last_day is not None
    rules = store_sales_rules(F.lit(first_day), F.lit(last_day)) if bounded else store_sales_rules()
    accepted, rejected = split_lines(raw, rules)
    return distinct_rows(accepted), rejected


def snapshot_pair(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """One row per position in either snapshot, with both counts side by side.

    A full outer join on ``inventory_id``; descriptive columns come from the
    opening row when there is one. ``in_both`` tells whether both snapshots
    list the position.
    """
    o = opening.select(
        "inventory_id",
        F.col("item").alias("_o_item"),
        F.col("store").alias("_o_store"),
        F.col("brand").alias("_o_brand"),
        F.col("onhand").alias("opening_onhand"),
        F.col("price").alias("opening_price"),
        "start_date",
        F.lit(True).alias("_in_opening"),
    )
    c = closing.select(
        "inventory_id",
        F.col("item").alias("_c_item"),
        F.col("store").alias("_c_store"),
        F.col("brand").alias("_c_brand"),
        F.col("onhand").alias("closing_onhand"),
        F.col("price").alias("closing_price"),
        "end_date",
        F.lit(True).alias("_in_closing"),
    )
    both = o.join(c, "inventory_id", "full_outer")
    return both.select(
        "inventory_id",
        F.coalesce("_o_item", "_c_item").alias("item"),
        F.coalesce("_o_store", "_c_store").alias("store"),
        F.coalesce("_o_brand", "_c_brand").alias("brand"),
        "opening_onhand",
        "opening_price",
        "start_date",
        "closing_onhand",
        "closing_price",
        "end_date",
        (F.col("_in_opening").isNotNull() & F.col("_in_closing").isNotNull()).alias("in_both"),
    )
