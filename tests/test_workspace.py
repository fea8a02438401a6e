"""The fingerprint of source files, and how shared tables are kept, joined and deleted."""

from __future__ import annotations

import os
import time

from stockflow.plans import jobs
from stockflow.plans.analysis import StockAnalysis
from stockflow.plans.workspace import Workspace, source_fingerprint
from stockflow.sources.tables import StockTables


def test_many_files_are_listed_quickly_and_changes_are_seen(spark, tmp_path):
    for folder in ("month=1", "month=2"):
        (tmp_path / folder).mkdir()
        for i in range(2500):
            (tmp_path / folder / f"part-{i}").touch()
    begun = time.monotonic()
    before = source_fingerprint(spark, str(tmp_path))
    assert time.monotonic() - begun < 3
    assert source_fingerprint(spark, str(tmp_path)) == before
    os.utime(tmp_path / "month=2" / "part-7", (1, 1))
    assert source_fingerprint(spark, str(tmp_path)) != before
    assert source_fingerprint(spark, str(tmp_path / "none")) == "missing"


def test_large_tables_get_more_shuffle_partitions(spark, tmp_path):
    """A fixed number of partitions would hold ever more rows each, until they spill."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:
        for megabytes, partitions in ((100, before), (300, "32"), (10, "32")):
            (tmp_path / "store_sales.parquet").mkdir(exist_ok=True)
            with open(tmp_path / "store_sales.parquet" / "part-0", "wb") as file:  # made up for the test: only its size matters
                file.truncate(megabytes * 2**20)
            Workspace.for_folder(spark, str(tmp_path), ("store_sales",))
            assert spark.conf.get(setting) == partitions
    finally:
        spark.conf.set(setting, before)


def test_released_tables_are_deleted_unless_in_use(spark, data_root, tmp_path):
    sources = {"a": "1"}
    one, other = (Workspace(spark, str(tmp_path), sources) for _ in range(2))
    shared, own = one.table("shared", lambda: spark.range(5).toDF("id"), ["a"]), one.table("own", lambda: spark.range(3).toDF("id"), ["a"], bucket_by="id")
    assert shared.count() == 5 and own.count() == 3
    seen = other.table("shared", lambda: spark.range(0).toDF("id"), ["a"])
    assert list(one.release()) == ["own"]
    assert seen.count() == 5 and not any((tmp_path / "own").rglob("*.parquet"))
    assert other.release().keys() == {"shared"} and not any((tmp_path / "shared").rglob("*.parquet"))

    freed = {r.table_name: r.freed_bytes for r in jobs.free_derived_tables(spark, f"{data_root}/sf0.001").collect()}
    assert {"ledger", "episodes", "classes", "order_details"} <= freed.keys() and min(freed.values()) > 0


def test_tables_of_an_earlier_run_stay(spark, tmp_path):
    """A finished table that this process did not write is read, never deleted."""
    workspace = Workspace(spark, str(tmp_path), {})
    path = workspace.location("old", [])
    spark.range(4).write.parquet(path)
    assert workspace.table("old", lambda: spark.range(0), []).count() == 4
    assert workspace.release() == {} and spark.read.parquet(path).count() == 4


def test_shared_tables_do_not_pass_through_the_driver(spark, tmp_path):
    """However small its files are, a shared table is joined without sending it whole to every task."""
    analysis = StockAnalysis(StockTables(), Workspace(spark, str(tmp_path), {}))
    kept = [analysis._keep(name, lambda: spark.range(5).toDF("id"), ()) for name in ("left", "right")]
    joined = kept[0].join(kept[1], "id")
    assert joined.count() == 5
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
