"""Physical plans of the core reports have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimflow.plans import jobs
from tests.oracle import sort_key, spark_rows


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["claim_metrics", "cheapest_chains", "common_quantities"])
def test_core_plans_stay_in_the_jvm(spark, small_dir, name):
    text = _formatted(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = _formatted(jobs.claim_metrics(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), Not(EqualTo(id,))" in text
    claims_schema = [ln for ln in text.splitlines() if ln.startswith("ReadSchema: struct<id:string,npi")][0]
    assert "loaded_at" not in claims_schema and "src_file" not in claims_schema


def test_listing_is_broadcast(spark, small_dir):
    text = _formatted(jobs.cheapest_chains(spark, small_dir))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


@pytest.mark.parametrize("name", ["cheapest_chains", "common_quantities"])
def test_top_k_is_limited_per_group_before_the_window(spark, small_dir, name):
    text = _formatted(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_listing_past_the_bound_is_joined_by_shuffle(spark, small_dir):
    expected = sorted(spark_rows(jobs.cheapest_chains(spark, small_dir)), key=sort_key)
    # Past the row bound no broadcast is requested; with the planner's own
    # size-based broadcast off as well, the join must shuffle both sides.
    spark.conf.set("claimflow.broadcast.maxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.cheapest_chains(spark, small_dir)
        text = _formatted(df)
        assert "BroadcastHashJoin" not in text
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
        assert sorted(spark_rows(df), key=sort_key) == expected
    finally:
        spark.conf.unset("claimflow.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
