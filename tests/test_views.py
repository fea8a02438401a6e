"""Derived tables registered as views answer Spark SQL the same as the jobs do."""

from __future__ import annotations

import pytest

from stockflow.plans import jobs
from stockflow.plans.analysis import PERIOD


def test_views_answer_sql_like_the_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    analysis = jobs.open_analysis(spark, folder, PERIOD)
    views = analysis.register_views(["store_scorecard", "abc_classes", "stockout_episodes"], prefix="t_")
    assert views == ["t_store_scorecard", "t_abc_classes", "t_stockout_episodes"]
    by_sql = sorted(tuple(r) for r in spark.sql("SELECT * FROM t_store_scorecard").collect())
    assert by_sql == sorted(tuple(r) for r in jobs.store_scorecard(spark, folder).collect())
    joined = spark.sql(
        """SELECT a.label, sum(e.days_no_stock) AS days
           FROM t_abc_classes a JOIN t_stockout_episodes e USING (inventory_id)
           GROUP BY a.label"""
    )
    direct = (
        analysis.abc.join(analysis.episodes, "inventory_id").groupBy("label").sum("days_no_stock")
    )
    assert sorted(tuple(r) for r in joined.collect()) == sorted(tuple(r) for r in direct.collect())
    analysis.release_views(views)
    assert not any(spark.catalog.tableExists(v) for v in views)


def test_unknown_view_name_is_refused(spark, data_root):
    analysis = jobs.open_analysis(spark, f"{data_root}/sf0.001", PERIOD)
    with pytest.raises(ValueError):
        analysis.register_views(["no_such_table"])
