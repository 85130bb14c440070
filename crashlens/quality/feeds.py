"""Data profiling for the source feed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, percentile_approx, when

from crashlens.functions.times import (
    month_start,
    parse_time,
    has_seconds,
    local_epoch_micros,
)
from crashlens.model import (
    CODED_COLUMNS,
    DISTRICT,
    LOCATION_FEED,
    PEOPLE_FEED,
    RECEIVED_AT,
    REPORT_FEED,
    REPORT_NUMBER,
    REPORT_TIME,
    STREET_ID,
    VEHICLE_FEED,
    Feed,
)
from crashlens.operators.frames import decode_labels, require, unpivot_values, union_all
from crashlens.warehouse import FeedWarehouse

JOIN_KEYS = {
    LOCATION_FEED: (REPORT_NUMBER, STREET_ID),
    VEHICLE_FEED: (REPORT_NUMBER,),
    PEOPLE_FEED: (REPORT_NUMBER,),
}


def timestamp_formats(raw_reports: DataFrame) -> DataFrame:
    """Count accident timestamps by delivery month and parse outcome.

    A timestamp is parsed with seconds, parsed without seconds, unparseable or missing.
    """
    outcome = (
        when(expr(f"coalesce(trim({REPORT_TIME}), '') = ''"), "missing")
        .when(isnull("time"), "unreadable")
        .when(has_seconds(REPORT_TIME), "with_seconds")
        .otherwise("without_seconds")
    )
    return (
        raw_reports.withColumn("time", parse_time(REPORT_TIME))
        .groupBy(
            month_start(RECEIVED_AT).alias("delivery_month"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def column_profile(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each used column: null, blank and exact distinct counts, max length and mode."""
    feed_columns = [
        (feed.name, column) for feed in raw_feeds for column in feed.columns
    ]

    def unpivot_feed(feed: Feed) -> DataFrame:
        columns_by_label = {
            feed_columns.index((feed.name, column)): column for column in feed.columns
        }
        return unpivot_values(raw_feeds[feed], columns_by_label, CODED_COLUMNS)

    value_counts = union_all(map(unpivot_feed, raw_feeds)).groupBy("label", "value")
    value_counts = value_counts.agg(F.sum("count").alias("count"))
    zero_counts = value_counts.sparkSession.range(len(feed_columns)).selectExpr(
        "INT(id) AS label", "0 AS count"
    )
    profile = (
        union_all([value_counts, zero_counts])
        .groupBy("label")
        .agg(
            expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(IF(trim(value) = '', count, 0)) AS blank_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return decode_labels(
        profile, dict(zip(("feed", "column_name"), zip(*feed_columns)))
    ).selectExpr(
        "feed",
        "column_name",
        "null_rows",
        "blank_rows",
        "distinct_values",
        "max_length",
        "top.value AS top_value",
        "coalesce(-top.rank, 0) AS top_rows",
    )


def delivery_delays(feeds: FeedWarehouse, accuracy: int = 5_000) -> DataFrame:
    """Return percentiles of the delay from accident to report arrival, in seconds, per district.

    These show how long it takes for a period's data to be complete. Each percentile is an
    observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    reports = require(feeds.staged(REPORT_FEED), DISTRICT)
    delay_micros = local_epoch_micros(RECEIVED_AT) - local_epoch_micros(REPORT_TIME)
    delays = reports.select(DISTRICT, delay_micros.alias("micros")).selectExpr(
        DISTRICT, "(micros - pmod(micros, 1000000)) DIV 1000000 AS delay"
    )
    district_stats = delays.groupBy(DISTRICT).agg(
        count("delay").alias("deliveries"),
        percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("delays"),
    )
    return district_stats.filter("deliveries > 0").selectExpr(
        DISTRICT,
        "deliveries",
        "delays[0] AS delay_p50",
        "delays[1] AS delay_p90",
        "delays[2] AS delay_p99",
    )


def find_heavy_hitters(
    feeds: FeedWarehouse,
    columns: Mapping[Feed, Sequence[str]] = JOIN_KEYS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find values that occur in more than ``min_share`` of a column's non-null rows.

    Typical examples are catch-all report numbers and dominant streets. A fixed-size frequent-items
    sketch finds them in one pass, without shuffling the keys. Its error is below ``min_share / 4``
    and the threshold is ``0.75 * min_share``, so no value above ``min_share`` is missed and none
    below ``min_share / 2`` is returned.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)

    def estimate_top_values(feed: Feed, column: str) -> DataFrame:
        return require(feeds.staged(feed), column).selectExpr(
            f"'{feed.name}' AS feed",
            f"'{column}' AS column_name",
            f"approx_top_k(STRING({column}), {top_k}, {max_items_tracked}) AS top",
            "count(*) AS filled_rows",
        )

    top_values = union_all(
        estimate_top_values(feed, column)
        for feed in columns
        for column in columns[feed]
    )
    candidates = top_values.selectExpr(
        "feed",
        "column_name",
        "inline(top) AS (key_value, rows_estimate)",
        "filled_rows",
    )
    return candidates.filter(f"rows_estimate >= {0.75 * min_share}D * filled_rows")
