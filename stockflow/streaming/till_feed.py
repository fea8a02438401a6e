"""Structured Streaming jobs over the till feed of sales lines.

The feed is any streaming DataFrame with the ``store_sales`` columns (a
file source over uploaded till files, a Kafka topic parsed to those
columns, ...), in any order. Each job writes its results under one folder
``root``:

* ``checkpoint/...``: Spark's offsets and commits. A stopped job started
  again with the same root resumes from there.
* ``..._lines/batch_id=<n>``: the distinct lines each micro-batch brought,
  by the day they were recorded. Exact copies of a line share that day, so a
  copy is recognised however late it comes, by reading only the days that a
  micro-batch touches.
* the job's output tables, written so that a micro-batch Spark replays
  after a failure overwrites its own files instead of adding to them.

``run_*`` starts a query and returns it; ``*_result`` reads the job's
current answer as a batch DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions import deal, distinct_rows
from stockflow.functions.dates import MICROS_PER_DAY, utc_day
from stockflow.plans import incremental as inc
from stockflow.sources.tables import SCHEMAS

SALES = "store_sales"
BATCH_ID = "batch_id"
LINE, RECORDED_DAY, DAY_PART = "line_hash", "recorded_day", "day_part"
LINE_LOG = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS[SALES])}, {LINE} long, {BATCH_ID} long, {RECORDED_DAY} date"

# Running totals are compacted once in so many micro-batches.
COMPACT_EVERY = 100

# A store-day closes this many days after it ends.
GRACE_DAYS = 7


def read_till_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Till files under ``path`` as a stream, with the declared sales schema.

    Files are taken oldest first; ``files_per_trigger`` caps how many one
    micro-batch reads.
    """
    reader = spark.readStream.schema(SCHEMAS[SALES])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches' rows of a table kept in ``batch_id`` folders; empty before the first."""
    return spark.read.schema(schema).parquet(path) if inc.list_names(spark, path) else spark.createDataFrame([], schema)


def new_lines(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """The distinct lines of a micro-batch that no earlier one brought, written to ``log``."""
    spark = batch.sparkSession
    named = batch.withColumn(LINE, F.xxhash64(*batch.columns)).withColumn(RECORDED_DAY, utc_day(F.col("recorded_at")))
    days = [r[0] for r in named.select(RECORDED_DAY).distinct().collect()]
    # A day's lines, or each of a few parts of them, go to one task; otherwise every task would write a file for every day.
    parts = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / max(len(days), 1))
    fresh = deal(named.withColumn(DAY_PART, F.pmod(LINE, F.lit(parts))), RECORDED_DAY, DAY_PART).dropDuplicates().drop(DAY_PART)
    earlier = _log(spark, log, LINE_LOG).where((F.col(BATCH_ID) < batch_id) & F.col(RECORDED_DAY).isin(days))
    if not earlier.isEmpty():
        fresh = fresh.join(earlier.select(RECORDED_DAY, LINE), [RECORDED_DAY, LINE], "left_anti").hint("rebalance", RECORDED_DAY)
    fresh.write.mode("overwrite").partitionBy(RECORDED_DAY).parquet(f"{log}/{BATCH_ID}={batch_id}")
    return _log(spark, log, LINE_LOG).where(F.col(BATCH_ID) == batch_id).select(*batch.columns)


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")


def _start(feed: DataFrame, each: Callable[[DataFrame, int], None], root: str, name: str, available_now: bool) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- running totals per position and day ------------------------------------------------------
POSITION_DAYS = "inventory_id string, sales_date date, units long, revenue double"


def run_position_sales(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep running position-day totals; each micro-batch writes what it adds to them.

    Every ``COMPACT_EVERY`` micro-batches, the updates so far are folded into one table.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, batch_id, f"{root}/position_sales_lines")
        sums = lines.groupBy("inventory_id", "sales_date").agg(
            F.sum(F.col("sales_quantity").cast("long")).alias("units"), F.sum("sales_total").alias("revenue")
        )
        _write(sums, f"{root}/position_sales_updates", batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_position_sales(batch.sparkSession, root)

    return _start(feed, add, root, "position_sales", available_now)


def _position_totals(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """The compacted totals plus the updates after them (up to ``through`` when given)."""
    done = _compacted_through(spark, root)
    rows = _log(spark, f"{root}/position_sales_updates", f"{POSITION_DAYS}, {BATCH_ID} long")
    if through is not None:
        rows = rows.where(F.col(BATCH_ID) <= through)
    if done is not None:
        compacted = spark.read.schema(POSITION_DAYS).parquet(f"{root}/position_sales_compacted/through={done}")
        rows = rows.where(F.col(BATCH_ID) > done).drop(BATCH_ID).unionByName(compacted)
    return rows.groupBy("inventory_id", "sales_date").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def _compacted_through(spark: SparkSession, root: str) -> int | None:
    marks = [int(n) for n in inc.list_names(spark, f"{root}/position_sales_compacted/done")]
    return max(marks) if marks else None


def position_sales_result(spark: SparkSession, root: str) -> DataFrame:
    """The total of every position-day written so far."""
    return _position_totals(spark, root)


def compact_position_sales(spark: SparkSession, root: str) -> int | None:
    """Fold every committed micro-batch's updates into one table; returns the last batch folded.

    Only batches in Spark's commit log are folded, so a batch still being
    written is left for the next compaction. The result then reads the
    compacted table and only the update folders after it. Safe to run while
    the stream runs, and again after a stop.
    """
    commits = [int(n) for n in inc.list_names(spark, f"{root}/checkpoint/position_sales/commits") if n.isdigit()]
    done = _compacted_through(spark, root)
    if not commits or (done is not None and max(commits) <= done):
        return done
    last = max(commits)
    _position_totals(spark, root, through=last).write.mode("overwrite").parquet(
        f"{root}/position_sales_compacted/through={last}"
    )
    inc.mark_done(spark, f"{root}/position_sales_compacted/done/{last}")
    return last


# -- store-day totals closed after a grace period -------------------------------------------------
def close_deadline(sales_date: Column) -> Column:
    """00:00 UTC of sales_date + 1 + GRACE_DAYS: lines recorded from then on are too late."""
    micros = (F.unix_date(sales_date).cast("long") + F.lit(GRACE_DAYS + 1)) * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def on_time(line_sales_date="sales_date", recorded_at="recorded_at") -> Column:
    return F.col(recorded_at) < close_deadline(F.col(line_sales_date))


STORE_DAYS = f"store int, sales_date date, lines long, units long, revenue double, {BATCH_ID} long"


def _sum_store_days(updates: DataFrame) -> DataFrame:
    return updates.groupBy("store", "sales_date").agg(*(F.sum(c).alias(c) for c in ("lines", "units", "revenue")))


def run_daily_store_sales(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Total on-time lines per store-day, emit each day as it closes, and set too-late lines aside.

    The newest ``recorded_at`` seen is the clock, kept per micro-batch: a day
    closes when the clock passes its deadline. An on-time line that comes after that still counts;
    its store-day is emitted again with the new total.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = new_lines(batch, batch_id, f"{root}/store_day_lines")
        _write(lines.where(~on_time()), f"{root}/late_lines", batch_id)
        sums = lines.where(on_time()).groupBy("store", "sales_date").agg(
            F.count("*").alias("lines"), F.sum(F.col("sales_quantity").cast("long")).alias("units"), F.sum("sales_total").alias("revenue")
        )
        _write(sums, f"{root}/store_day_updates", batch_id)

        _write(lines.agg(F.max("recorded_at").alias("newest")), f"{root}/store_day_clock", batch_id)
        clock = _log(spark, f"{root}/store_day_clock", f"newest timestamp, {BATCH_ID} long").where(F.col(BATCH_ID) <= batch_id)
        before, now = clock.agg(F.max(F.when(F.col(BATCH_ID) < batch_id, F.col("newest"))), F.max("newest")).first()
        deadline = close_deadline(F.col("sales_date"))
        written = _log(spark, f"{root}/store_day_updates", STORE_DAYS).where(F.col(BATCH_ID) <= batch_id)
        if before is not None:  # days closed before are only read if they have new lines
            days = [r[0] for r in written.where(F.col(BATCH_ID) == batch_id).select("sales_date").distinct().collect()]
            still_open = F.col("sales_date") >= F.date_sub(utc_day(F.lit(before)), GRACE_DAYS + 1)
            written = written.where(still_open | F.col("sales_date").isin(days))
        updates = written.where(deadline <= F.lit(now))
        touched = updates.where(F.col(BATCH_ID) == batch_id).select("store", "sales_date", F.lit(True).alias("touched"))
        closing = updates.join(touched, ["store", "sales_date"], "left").where(
            F.col("touched") | F.lit(before is None) | (deadline > F.lit(before))
        )
        _write(_sum_store_days(closing), f"{root}/store_days", batch_id)

    return _start(feed, add, root, "daily_store_sales", available_now)


def closed_store_days(spark: SparkSession, root: str) -> DataFrame:
    """The newest total emitted for each closed store-day."""
    newest = F.max_by(F.struct("lines", "units", "revenue"), BATCH_ID).alias("t")
    days = _log(spark, f"{root}/store_days", STORE_DAYS).groupBy("store", "sales_date").agg(newest)
    return days.select("store", "sales_date", "t.*")


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines recorded after their store-day had closed."""
    return spark.read.schema(SCHEMAS[SALES]).parquet(f"{root}/late_lines")


def daily_store_sales_result(spark: SparkSession, root: str) -> DataFrame:
    """Totals of all store-days with an on-time line, closed or still open."""
    return _sum_store_days(_log(spark, f"{root}/store_day_updates", STORE_DAYS))


# -- stockout alerts ----------------------------------------------------------------------------
def _fixed_movements(opening: DataFrame, purchases: DataFrame) -> DataFrame:
    start = opening.select(
        "inventory_id", F.col("start_date").alias("date"), F.col("onhand").cast("long").alias("quantity")
    )
    receipts = (
        distinct_rows(purchases)
        .where(F.col("receiving_date").isNotNull())
        .select("inventory_id", F.col("receiving_date").alias("date"), F.col("quantity").cast("long").alias("quantity"))
    )
    return start.unionByName(receipts)


def _zero_days(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("current_stock") == 0).select("inventory_id", "date")


def run_stockout_alerts(
    feed: DataFrame, opening: DataFrame, purchases: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the every-line ledger current as sales stream in and log alerts raised and cleared.

    Opening stock and receipts are fixed; each micro-batch of distinct sales
    lines is merged into the ledger table as one batch. For the positions it
    touched, the zero-stock days before and after are compared and written to
    ``alert_log/batch_id=<n>`` with ``raised`` true or false. When Spark
    replays a batch that was merged already, only its alerts are written again.
    """
    spark = feed.sparkSession
    table = inc.MergedTable(
        spark, f"{root}/ledger", inc.ledger_fold, initial=_fixed_movements(opening, purchases), month_of="date", running=True
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = (
            new_lines(batch, batch_id, f"{root}/alert_lines").select(
                F.lit(batch_id).cast("long").alias(inc.BATCH),
                "inventory_id",
                F.col("sales_date").alias("date"),
                (-F.col("sales_quantity").cast("long")).alias("quantity"),
            )
            .groupBy(inc.BATCH, *inc.LEDGER_KEYS)
            .agg(F.sum("quantity").alias("quantity"))
        )
        if batch_id not in table.applied():
            table.apply(changes, batches_per_merge=1)
        before, after = (table.version_at(n) for n in (batch_id - 1, batch_id))
        touched = changes.select("inventory_id").distinct()
        now = _zero_days(after).join(touched, "inventory_id", "left_semi")
        was = _zero_days(before).join(touched, "inventory_id", "left_semi")
        raised = now.join(was, list(inc.LEDGER_KEYS), "left_anti").withColumn("raised", F.lit(True))
        cleared = was.join(now, list(inc.LEDGER_KEYS), "left_anti").withColumn("raised", F.lit(False))
        raised.unionByName(cleared).write.mode("overwrite").parquet(f"{root}/alert_log/{BATCH_ID}={batch_id}")

    return _start(feed, merge, root, "stockout_alerts", available_now)


def stockout_alerts_result(spark: SparkSession, root: str, opening: DataFrame, purchases: DataFrame) -> DataFrame:
    """Positions and days whose end-of-day stock is exactly zero in the current ledger."""
    table = inc.MergedTable(
        spark, f"{root}/ledger", inc.ledger_fold, initial=_fixed_movements(opening, purchases), month_of="date", running=True
    )
    return _zero_days(table.current())
