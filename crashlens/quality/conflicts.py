"""Audits of rows dropped or resolved silently during a load, and of inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, when, year

from crashlens.functions.records import is_death, is_yes
from crashlens.functions.times import local_epoch_micros
from crashlens.model import (
    DIMENSION_TABLES,
    FACT_TABLES,
    FEEDS,
    PEOPLE,
    RECEIVED_AT,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    Feed,
    Table,
)
from crashlens.operators.dedupe import nulls_last_struct
from crashlens.operators.frames import count_by_label, require, union_all
from crashlens.operators.joins import lookup_join, salted_join
from crashlens.runtime import materialize, materialize_in_small_tasks
from crashlens.views import accidents
from crashlens.warehouse import FeedWarehouse, Warehouse


def load_reconciliation(feeds: FeedWarehouse) -> DataFrame:
    """Reconcile feed row counts with loaded row counts for each fact table.

    Each row is classified as ``null_key``, ``orphan``, ``repeated`` (an exact duplicate),
    ``conflicting`` (a version dropped by deduplication) or ``loaded``. These sum to ``rows_in``.
    """
    report_keys = feeds.table(REPORTS, []).withColumn("known", lit(True))

    def count_per_report(label: int, table: Table) -> DataFrame:
        report_number = expr(
            f"nvl2({table.key[-1]}, {REPORT_NUMBER}, NULL) AS {REPORT_NUMBER}"
        )
        version_counts = feeds.offered(table).groupBy(*table.columns).count()
        key_counts = version_counts.groupBy(*table.key).agg(
            expr("sum(count) AS rows"), expr("count(*) AS versions")
        )
        report_counts = key_counts.groupBy(report_number).agg(
            expr("sum(rows) AS rows"),
            expr("sum(versions) AS versions"),
            expr("count(*) AS keys"),
        )
        return report_counts.join(report_keys, REPORT_NUMBER, "left").withColumn(
            "label", lit(label)
        )

    outcome_counts = count_by_label(
        union_all(
            count_per_report(label, table) for label, table in enumerate(FACT_TABLES)
        ),
        {"table_name": [table.name for table in FACT_TABLES]},
        rows_in="rows",
        null_key=f"IF({REPORT_NUMBER} IS NULL, rows, 0)",
        orphan=f"IF({REPORT_NUMBER} IS NOT NULL AND known IS NULL, rows, 0)",
        repeated="IF(known, rows - versions, 0)",
        conflicting="IF(known, versions - keys, 0)",
        loaded="IF(known, keys, 0)",
    )
    return materialize_in_small_tasks(outcome_counts)


def key_conflicts(feeds: FeedWarehouse) -> DataFrame:
    """Return fact keys with multiple distinct ``versions`` and the ``fields`` that differ."""

    def find_conflicts(table: Table) -> DataFrame:
        differing_fields_sql = ", ".join(
            f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
            for name in table.attributes
        )
        versions = require(feeds.offered(table), *table.key).distinct()
        key_stats = versions.groupBy(*table.key).agg(
            expr("count(*) AS versions"),
            expr(f"concat_ws(',', {differing_fields_sql}) AS fields"),
        )
        sequence_sql = "0" if table is REPORTS else table.key[1]
        return key_stats.filter("versions > 1").selectExpr(
            f"'{table.name}' AS table_name",
            REPORT_NUMBER,
            f"{sequence_sql} AS sequence_number",
            "versions",
            "fields",
        )

    return union_all(map(find_conflicts, FACT_TABLES))


def label_conflicts(feeds: FeedWarehouse) -> DataFrame:
    """Return the loaded and most frequent descriptions of each code that has more than one."""

    def unpivot_descriptions(feed: Feed) -> DataFrame:
        tables = [table for table in DIMENSION_TABLES if table.feed is feed]
        stack_args = ", ".join(
            f"'{table.name}', STRING({table.key[0]}), {table.feed_columns[1]}"
            for table in tables
        )
        group_columns = [
            column for table in tables for column in table.feed_columns[:2]
        ]
        combinations = feeds.staged(feed).groupBy(*group_columns).count()
        return combinations.selectExpr(
            f"stack({len(tables)}, {stack_args}) AS (table_name, code, description)",
            "count",
        )

    descriptions = require(
        union_all(map(unpivot_descriptions, FEEDS)), "code", "description"
    )
    by_description = descriptions.groupBy("table_name", "code", "description")
    counts = by_description.agg(F.sum("count").alias("count"))
    code_stats = counts.groupBy("table_name", "code").agg(
        expr("count(*) AS descriptions"),
        expr("max(struct(description, count)) AS kept"),
        expr("max(struct(count, description)) AS usual"),
    )
    return code_stats.filter("descriptions > 1").selectExpr(
        "table_name",
        "code",
        "descriptions",
        "kept.description AS kept_description",
        "kept.count AS kept_rows",
        "usual.description AS usual_description",
        "usual.count AS usual_rows",
    )


def corrected_deaths(feeds: FeedWarehouse) -> DataFrame:
    """Compare death counts in the warehouse with the latest feed records, per accident year.

    Deduplication keeps each person's first row in sort order, and injured sorts before dead.
    Someone who died days after the accident is therefore counted as ``missed``. A loaded death
    that was later corrected is counted as ``withdrawn``.
    """
    is_fatality = is_death()
    staleness = (-local_epoch_micros(RECEIVED_AT)).alias("staleness")
    staged_people = require(feeds.staged(PEOPLE.feed), *PEOPLE.key).select(
        *PEOPLE.columns, staleness
    )
    fatality_keys = materialize(
        staged_people.filter(is_fatality).select(*PEOPLE.key).distinct()
    )
    death_flags = (
        lookup_join(staged_people.distinct(), fatality_keys, PEOPLE.key, "left_semi")
        .groupBy(*PEOPLE.key)
        .agg(
            min_by(is_fatality, nulls_last_struct(PEOPLE.attributes)).alias("loaded"),
            min_by(
                is_fatality, nulls_last_struct(["staleness", *PEOPLE.attributes])
            ).alias("latest"),
        )
    )
    reports = feeds.table(REPORTS, [REPORT_TIME])
    deaths_with_time = salted_join(
        death_flags.filter("loaded OR latest"),
        reports,
        feeds.skew(PEOPLE, REPORT_NUMBER),
    )
    return deaths_with_time.groupBy(year(REPORT_TIME).alias("accident_year")).agg(
        expr("count_if(loaded) AS loaded_deaths"),
        expr("count_if(NOT loaded) AS missed"),
        expr("count_if(NOT latest) AS withdrawn"),
        expr("count_if(latest) AS current_deaths"),
    )


def fatality_flag_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return reports whose fatality flag disagrees with the severities of the people involved."""
    is_flagged = is_yes("indicador_fatalidade")
    mismatch_reason = (
        when(is_flagged & expr("people = 0"), "flag_without_people")
        .when(is_flagged & expr("deaths = 0"), "flag_without_death")
        .when(~is_flagged & expr("deaths > 0"), "death_without_flag")
    )
    reports = accidents(warehouse, ["indicador_fatalidade"])
    return require(reports.withColumn("problem", mismatch_reason), "problem")
