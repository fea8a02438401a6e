"""Tables kept current by merging daily batches, safe to stop and resume.

A :class:`MergedTable` lives in one folder:

* ``arrivals/after=<day>/``: the changes of every batch later than that
  day, already reduced to one row per key and batch, written once before
  the merges that apply them. Writing them again gives the same files.
* ``merged/through=<day>/``: the table after every batch up to that day.
  A merge reads the previous version and the new batches and writes a new
  version to a new folder, so no job reads and overwrites the same files.
* ``progress/<day>``: a marker created after a merge has committed; the newest
  one names the last applied batch. It is written under another name and then
  renamed, so a marker is either whole or not there. Corrections of a day merged
  before get markers of their own, ``progress/<day>+<number>``.

A run lists the batches later than the last applied one, oldest first,
and merges them in runs of at most ``batches_per_merge``. A stop at any
point leaves either the recorded state or a partial write that the next
run redoes from the recorded batch. Of a batch at or before the recorded one,
tables of sums (``measures``) merge only what it gained since, so replaying it
changes nothing; other tables skip it. The list of batch days is the
only thing brought to the driver, and it grows with calendar days, not
with data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions import deal, distinct_rows
from stockflow.functions.dates import utc_day

BATCH = "batch"
# Folder-name column of a month-partitioned table version.
MONTH_PART = "month_part"
# Entry of a progress marker that counts the corrections merged so far.
CORRECTIONS = "corrections"


def _tag(batch) -> str:
    """Folder name part for a batch: ISO day for dated batches, the number otherwise."""
    return batch.isoformat() if isinstance(batch, date) else str(batch)

Fold = Callable[[DataFrame | None, DataFrame], DataFrame]


def additive_fold(keys: Sequence[str], measures: Sequence[str]) -> Fold:
    """Merge that adds each measure of a key to its earlier value (an upsert by key)."""

    def fold(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        rows = changes.select(*keys, *measures)
        if previous is not None:
            rows = previous.select(*keys, *measures).unionByName(rows)
        return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    return fold


class MergedTable:
    """A keyed table maintained by merging batches of changes in batch order.

    With ``month_of`` set to the table's date key, the table is kept as one
    folder per calendar month of that date, and a merge rewrites only the
    months it changes: the months of its changes, and with ``running`` set
    (a running balance per key, like the ledger) every later month too. Beside
    each month of such a table, ``balances/`` holds every key's balance at its
    end, so a merge starts from the one of the month before and opens no
    earlier month. The progress marker of a merge holds the folder of every
    month, so months a merge leaves alone carry over without a copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold: Fold,
        initial: DataFrame | None = None,
        month_of: str | None = None,
        running: bool = False,
        measures: Sequence[str] = (),
        whole_extracts: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fold = fold
        self.initial = initial
        self.month_of = month_of
        self.running = running
        self.measures = tuple(measures)
        self.whole_extracts = whole_extracts

    # -- state on disk ----------------------------------------------------
    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _markers(self) -> dict:
        """The newest marker of each merge that has committed. One without content belongs to a merge cut short."""
        newest: dict = {}
        for name in list_names(self.spark, self._path("progress"), filled=True):
            tag, _, correction = name.partition("+")
            newest[_parse_tag(tag)] = max(newest.get(_parse_tag(tag), (-1, "")), (int(correction or 0), name))
        return {batch: name for batch, (_, name) in newest.items()}

    def applied(self) -> list:
        """The last batch of every merge that has committed, in order."""
        return sorted(self._markers())

    def applied_through(self):
        """The last batch whose merge has committed, or None before the first."""
        return max(self.applied(), default=None)

    def version_at(self, batch) -> DataFrame | None:
        """The table after the merges up to ``batch``."""
        return self._version(max((m for m in self.applied() if m <= batch), default=None))

    def current(self) -> DataFrame | None:
        """The table after the last applied batch (the initial table before any)."""
        return self._version(self.applied_through())

    def _manifest(self, through) -> dict:
        return json.loads(read_text(self.spark, self._path(f"progress/{self._markers()[through]}")))

    def _months(self, through) -> dict[str, str]:
        return {m: path for m, path in self._manifest(through).items() if m != CORRECTIONS}

    def _mark(self, through, last, months: dict[str, str], correction: int = 0) -> None:
        """Record the month folders after a merge, and how many corrections they hold."""
        held = 0 if through is None else self._manifest(through).get(CORRECTIONS, 0)
        name = f"{_tag(last)}+{held + correction}" if correction else _tag(last)
        mark_done(self.spark, self._path(f"progress/{name}"), json.dumps({**months, CORRECTIONS: held + correction}))

    def _version(self, through) -> DataFrame | None:
        if through is None:
            return self.initial_state()
        if self.month_of is None:
            return self.spark.read.parquet(self._path(f"merged/through={_tag(through)}"))
        return self.spark.read.parquet(*sorted(self._months(through).values()))

    def initial_state(self) -> DataFrame | None:
        return None if self.initial is None else self.fold(None, self.initial)

    # -- merging ------------------------------------------------------------
    def apply(self, changes: DataFrame, batches_per_merge: int = 31, max_merges: int | None = None) -> DataFrame | None:
        """Merge every pending batch of ``changes`` (a ``batch`` column plus the rows).

        The changes later than the last applied batch are first written once
        to ``arrivals/after=<last applied>``, range partitioned by batch and
        key and sorted by batch, so the source is scanned once however many
        merges follow, a large batch is spread over many tasks, and each merge
        reads only the files whose batch range it needs. Whole extracts are large
        and mostly come in files of their own, so they are only sorted, not moved.
        Writing the same arrivals again gives the same files. ``max_merges`` stops after that
        many merges, as a stop would; the next call carries on from the
        recorded batch.
        """
        done = self.applied_through()
        if done is not None and self.measures:
            self._correct(changes, done)
        todo = changes if done is None else changes.where(F.col(BATCH) > F.lit(done))
        key = [c for c in todo.columns if c != BATCH][:1]
        arrivals = self._path(f"arrivals/after={_tag(done) if done is not None else 'start'}")
        if self.whole_extracts:
            ordered = todo.sortWithinPartitions(BATCH, *key)
        else:
            ordered = todo.repartitionByRange(BATCH, *key).sortWithinPartitions(BATCH)
        ordered.write.mode("overwrite").parquet(arrivals)
        written = self.spark.read.parquet(arrivals)
        pending = sorted(r[0] for r in written.select(BATCH).distinct().collect())
        runs = [pending[i : i + batches_per_merge] for i in range(0, len(pending), batches_per_merge)]
        through = done
        for run in runs[:max_merges]:
            self._merge_run(written, run, through)
            through = run[-1]
        return self._version(through)

    def _correct(self, changes: DataFrame, done) -> None:
        """Merge what batches up to ``done`` hold now beyond what was merged of them.

        A day's batch may grow after it was merged, as more lines of the day
        arrive. The rows merged so far are those of each ``arrivals`` folder up
        to the start of the next, plus earlier corrections.
        """
        keys = [c for c in changes.columns if c not in self.measures]
        starts = sorted(
            (_parse_tag(n.removeprefix("after=")) for n in list_names(self.spark, self._path("arrivals")) if n != "after=start")
        )
        merged = []
        for begin, end in zip([None, *starts], [*starts, done]):
            if begin is None or begin < end:
                rows = self.spark.read.parquet(self._path(f"arrivals/after={'start' if begin is None else _tag(begin)}"))
                merged.append(rows.where(F.col(BATCH) <= F.lit(end)))
        number = self._manifest(done).get(CORRECTIONS, 0)
        merged += [self.spark.read.parquet(self._path(f"{CORRECTIONS}/{n}")) for n in range(number)]
        missing = changes.where(F.col(BATCH) <= F.lit(done)).select(*keys, *self.measures)
        for rows in merged:
            missing = missing.unionByName(rows.select(*keys, *((-F.col(m)).alias(m) for m in self.measures)))
        missing = missing.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in self.measures))
        missing = missing.where(F.greatest(F.lit(0.0), *(F.abs(F.col(m)).cast("double") for m in self.measures)) > 1e-6)
        path = self._path(f"{CORRECTIONS}/{number}")
        missing.write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path)
        if not rows.isEmpty():
            self._merge_months(rows.drop(BATCH), done, done, suffix=f"-corrected-{number}")

    def _merge_run(self, written: DataFrame, run: list, through) -> None:
        first, last = run[0], run[-1]
        batch = written.where(F.col(BATCH).between(F.lit(first), F.lit(last))).drop(BATCH)
        if self.month_of is None:
            merged = self.fold(self._version(through), batch)
            merged.write.mode("overwrite").parquet(self._path(f"merged/through={_tag(last)}"))
            mark_done(self.spark, self._path(f"progress/{_tag(last)}"), json.dumps({}))
            return
        self._merge_months(batch, through, last)

    def _merge_months(self, batch: DataFrame, through, last, suffix: str = "") -> None:
        month = F.trunc(F.col(self.month_of), "month")
        if through is None:
            kept: dict[str, str] = {}
            merged = self.fold(None, batch if self.initial is None else self.initial.unionByName(batch))
        else:
            months = self._months(through)
            touched = sorted(r[0].isoformat() for r in batch.select(month.alias("m")).distinct().collect())
            if not touched:
                self._mark(through, last, months)
                return
            if self.running:
                redo = {m for m in months if m >= touched[0]} | set(touched)
            else:
                redo = set(touched)
            kept = {m: path for m, path in months.items() if m not in redo}
            previous_paths = sorted(path for m, path in months.items() if m in redo)
            previous = self.spark.read.parquet(*previous_paths) if previous_paths else None
            if self.running and kept:
                merged = self._fold_after_carry(previous, batch, self._balances(kept[max(kept)]), touched[0])
            else:
                merged = self.fold(previous, batch)
        out = self._path(f"versions/through={_tag(last)}{suffix}")
        merged.withColumn(MONTH_PART, month).write.mode("overwrite").partitionBy(MONTH_PART).parquet(out)
        prefix = f"{MONTH_PART}="
        new = {n[len(prefix) :]: f"{out}/{n}" for n in list_names(self.spark, out) if n.startswith(prefix)}
        if self.running and new:
            self._write_balances(out, sorted(new), batch.columns[0], kept[max(kept)] if kept else None)
        self._mark(through, last, {**kept, **new}, correction=int(bool(suffix)))

    def _balances_path(self, month_path: str) -> str:
        return self._path("balances") + month_path.removeprefix(self._path("versions"))

    def _balances(self, month_path: str) -> DataFrame:
        """Each key's balance at the end of a month, given the month's folder."""
        return self.spark.read.parquet(self._balances_path(month_path))

    def _write_balances(self, out: str, months: list[str], key: str, before: str | None) -> None:
        """Write every key's balance at the end of each of the ``months`` just written to ``out``."""
        rows = self.spark.read.parquet(out).select(key, F.trunc(self.month_of, "month").alias("month"), "quantity")
        if before is not None:
            rows = rows.unionByName(self._balances(before).select(key, F.lit(date.fromisoformat(months[0])).alias("month"), "quantity"))
        # A key has no balance before its first row.
        ends = [F.sum(F.when(F.col("month") <= F.lit(date.fromisoformat(m)), F.col("quantity"))) for m in months]
        by_month = F.array(*(F.struct(F.lit(m).alias(MONTH_PART), end.alias("quantity")) for m, end in zip(months, ends)))
        balances = rows.groupBy(key).agg(by_month.alias("ends")).select(key, F.inline("ends")).where(F.col("quantity").isNotNull())
        balances.write.mode("overwrite").partitionBy(MONTH_PART).parquet(self._balances_path(out))

    def _fold_after_carry(self, previous: DataFrame | None, batch: DataFrame, balances: DataFrame, start: str) -> DataFrame:
        """Fold the rewritten months, starting each key from its balance before them."""
        key = batch.columns[0]
        start_day = date.fromisoformat(start)
        carry = balances.select(key, F.lit(start_day - timedelta(days=1)).alias(self.month_of), "quantity")
        rows = carry if previous is None else previous.select(*carry.columns).unionByName(carry)
        folded = self.fold(rows, batch)
        return folded.where(F.col(self.month_of) >= F.lit(start_day))


def _parse_tag(text: str):
    try:
        return date.fromisoformat(text)
    except ValueError:
        return int(text)


def list_names(spark: SparkSession, folder: str, filled: bool = False) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist), skipping hidden ones and, if ``filled``, empty files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if not filled or status.getLen() > 0]
    return [n for n in names if not n.startswith(("_", "."))]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def mark_done(spark: SparkSession, path: str, text: str = "") -> None:
    """Create the marker file of a committed merge, holding ``text``; the last step of a merge.

    A hidden file takes the text first and is then renamed. A marker left empty by a
    store that copies to rename is written over.
    """
    folder, _, name = path.rpartition("/")
    fs, hidden = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    _write_text(fs, hidden, text)
    target = _fs(spark, path)[1]
    if not fs.rename(hidden, target):
        _write_text(fs, target, text)
        fs.delete(hidden, False)


def _write_text(fs, hpath, text: str) -> None:
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# -- the two maintained tables ---------------------------------------------------------------
SALES_KEYS = ("inventory_id", "sales_date")
SALES_MEASURES = ("lines", "units", "revenue")


def sales_batches(sales: DataFrame) -> DataFrame:
    """Till lines as daily batches of per-position, per-day changes.

    A batch is the UTC day a line was recorded. Exact copies of a line share
    its recorded_at and so its batch; they count once.
    """
    return (
        distinct_rows(sales)
        .groupBy(utc_day(F.col("recorded_at")).alias(BATCH), *SALES_KEYS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("sales_quantity").cast("long")).alias("units"),
            F.sum("sales_total").alias("revenue"),
        )
    )


def daily_sales_table(spark: SparkSession, root: str) -> MergedTable:
    """The position-by-day sales table kept at ``root``."""
    return MergedTable(spark, root, additive_fold(SALES_KEYS, SALES_MEASURES), month_of="sales_date", measures=SALES_MEASURES)


LEDGER_KEYS = ("inventory_id", "date")


def ledger_batches(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Receipts and sales as daily batches of per-position, per-day stock changes.

    Receipts belong to the batch of their receiving day (lines not yet
    received belong to none); sales to the UTC day they were recorded,
    dated by their sales day. Exact copies of a line count once.
    """
    receipts = (
        distinct_rows(purchases)
        .where(F.col("receiving_date").isNotNull())
        .select(
            F.col("receiving_date").alias(BATCH),
            "inventory_id",
            F.col("receiving_date").alias("date"),
            F.col("quantity").cast("long").alias("quantity"),
        )
    )
    sold = distinct_rows(sales).select(
        utc_day(F.col("recorded_at")).alias(BATCH),
        "inventory_id",
        F.col("sales_date").alias("date"),
        (-F.col("sales_quantity").cast("long")).alias("quantity"),
    )
    return receipts.unionByName(sold).groupBy(BATCH, *LEDGER_KEYS).agg(F.sum("quantity").alias("quantity"))


def ledger_fold(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Add the changes to each position's day and bring every later balance up to date."""
    rows = changes.select(*LEDGER_KEYS, "quantity")
    if previous is not None:
        rows = previous.select(*LEDGER_KEYS, "quantity").unionByName(rows)
    daily = rows.groupBy(*LEDGER_KEYS).agg(F.sum("quantity").alias("quantity"))
    running = Window.partitionBy("inventory_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(*LEDGER_KEYS, "quantity", F.sum("quantity").over(running).alias("current_stock"))


def ledger_table(spark: SparkSession, root: str, opening: DataFrame) -> MergedTable:
    """The stock ledger kept at ``root``, starting from the opening counts."""
    start = opening.select(
        "inventory_id", F.col("start_date").alias("date"), F.col("onhand").cast("long").alias("quantity")
    )
    return MergedTable(spark, root, ledger_fold, initial=start, month_of="date", running=True, measures=("quantity",))


# -- order lines from successive extracts ------------------------------------------------------
# Columns fixed when an order line is placed; the dates after them fill in later.
ORDER_LINE_KEY = (
    "inventory_id",
    "item",
    "store",
    "brand",
    "vendor_number",
    "vendor_name",
    "po_number",
    "po_date",
    "purchase_price",
    "quantity",
    "pay_amount",
)
ORDER_LINE_DATES = ("receiving_date", "invoice_date", "pay_date")
LINE_SEQ = "line_seq"


def order_line_fold(previous: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Take over every order line that the extract holds; keep those it lacks.

    Lines that share all placed columns are replaced together, so each keeps
    its own dates. Exact repeats count once. Distinct lines that share the placed
    columns (split deliveries) are told apart by ``line_seq``, counted in order of
    their dates with unknown dates last.
    """
    newer = F.col("_newer")
    rows = extract.select(*ORDER_LINE_KEY, *ORDER_LINE_DATES, F.lit(True).alias("_newer"))
    if previous is not None:
        rows = rows.unionByName(previous.select(*ORDER_LINE_KEY, *ORDER_LINE_DATES, F.lit(False).alias("_newer")))
    # Old and new lines are dealt out and sorted once, which puts repeats side by side and the extract's lines first.
    alike = Window.partitionBy(*ORDER_LINE_KEY).orderBy(newer.desc(), *(F.col(c).asc_nulls_last() for c in ORDER_LINE_DATES))
    line = F.struct("_newer", *ORDER_LINE_DATES)
    numbered = deal(rows, "inventory_id").select(
        "*",
        F.dense_rank().over(alike).alias(LINE_SEQ),
        F.first("_newer").over(alike).alias("_in_extract"),
        line.eqNullSafe(F.lag(line).over(alike)).alias("_repeat"),
    )
    return numbered.where((newer == F.col("_in_extract")) & ~F.col("_repeat")).select(*ORDER_LINE_KEY, LINE_SEQ, *ORDER_LINE_DATES)


def order_line_table(spark: SparkSession, root: str) -> MergedTable:
    """The order-line table kept at ``root``, one batch per extract day.

    Each batch is a whole extract, so merge them one at a time
    (``apply(extracts, batches_per_merge=1)``).
    """
    return MergedTable(spark, root, order_line_fold, whole_extracts=True)
