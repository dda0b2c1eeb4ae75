"""Ranks and curves of skewed groups."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from creditflow.operators import metrics, ranking


@pytest.fixture
def rows(spark):
    """Nine tenths of the rows are in one group; one group is NULL."""
    group = F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 20 > 0, "cold")
    return spark.range(2000).select("id", group.alias("group"), (F.col("id") % 7 == 0).cast("int").alias("label"), (F.col("id") % 97 / 97).alias("score"))


@pytest.mark.parametrize("most", [100_000, 0])
def test_ranks_within_skewed_groups(rows, most, monkeypatch):
    """With few groups these are sent to all tasks, otherwise copied to several places."""
    monkeypatch.setattr(ranking, "BROADCAST_GROUPS", most)
    out = ranking.rank_within(rows, ["group"], ["id"]).collect()
    for group in ("hot", "cold", None):
        ids = sorted((r["rank"], r["id"]) for r in out if r["group"] == group)
        assert [rank for rank, _ in ids] == list(range(len(ids))) and [i for _, i in ids] == sorted(i for _, i in ids)
    assert len(out) == 2000


def test_no_rows_are_dealt_out_by_group(spark, rows):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (ranking.rank_within(rows, ["group"], ["id"]), metrics.score_curve(rows, by=["group"])):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and not re.search(r"hashpartitioning\(", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
