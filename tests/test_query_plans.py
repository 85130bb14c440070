"""Tests for the physical plan properties that the standard reports rely on at scale."""

from __future__ import annotations

import re

from crashlens.model import PEOPLE, REPORT_TIME, REPORTS
from crashlens.operators.joins import KeySkew, salted_join
from crashlens.reports import charts
from crashlens.warehouse import FeedWarehouse


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_scan_prunes_columns_and_pushes_down_null_key_filter(spark, sample_dir):
    plan = get_formatted_plan(
        FeedWarehouse.open(spark, sample_dir).table(REPORTS, [REPORT_TIME])
    )
    assert "ReadSchema: struct<numero_boletim:string,data_hora_boletim:string>" in plan
    assert "PushedFilters: [IsNotNull(numero_boletim)]" in plan


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_formatted_plan(
        FeedWarehouse.open(spark, sample_dir).table(PEOPLE, orphans_ok=True)
    )
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_hourly_lethality_join_adds_no_extra_shuffle(strained, sample_dir):
    plan = get_formatted_plan(
        charts.hourly_lethality(FeedWarehouse.open(strained, sample_dir))
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert sorted(shuffle_keys) == [
        ["hora_dia"],
        [*REPORTS.key],
        [*REPORTS.key],
        [*PEOPLE.key],
    ]


def test_per_report_totals_are_never_broadcast(spark, sample_dir):
    warehouse = FeedWarehouse.open(spark, sample_dir)
    for report_fn in (charts.hourly_lethality, charts.casualties_per_report):
        assert "Broadcast" not in get_formatted_plan(report_fn(warehouse))


def test_salted_join_skips_broadcast_for_many_keys_despite_small_size_estimate(spark):
    large_df = spark.range(10**9)
    key_skew = KeySkew(("id",))
    assert "Broadcast" in get_formatted_plan(large_df.join(spark.range(10**6), "id"))
    assert "Broadcast" not in get_formatted_plan(
        salted_join(large_df, spark.range(10**6), key_skew)
    )
    assert "Broadcast" in get_formatted_plan(
        salted_join(large_df, spark.range(1000), key_skew)
    )


def test_street_ranking_uses_top_n_sort_without_forced_broadcast(strained, sample_dir):
    plan = get_formatted_plan(
        charts.street_ranking(FeedWarehouse.open(strained, sample_dir))
    )
    assert "TakeOrderedAndProject" in plan
    assert "Broadcast" not in plan
    assert "ignorar" not in plan
