"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    xxhash64,
    year,
)

from crashlens.model import (
    LOCATION_FEED,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    STREET_ID,
    STREET_NAME,
)
from crashlens.operators.frames import require
from crashlens.sources.store import TableStore
from crashlens.views import get_report_streets
from crashlens.warehouse import FeedWarehouse, Warehouse

MONTHLY_SKETCHES = "monthly_street_sketches"

# 2**14 registers: at most 16 KiB, 0.8% standard error, and nearly exact at low cardinality.
SKETCH_BITS = 14


def street_accident_estimates(feeds: FeedWarehouse) -> DataFrame:
    """Estimate distinct report numbers per street name from the raw feed in a single shuffle."""
    locations = require(feeds.staged(LOCATION_FEED), STREET_NAME, REPORT_NUMBER)
    # Hash the report number first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(REPORT_NUMBER), SKETCH_BITS)
    return locations.groupBy(STREET_NAME).agg(
        count("*").alias("feed_rows"),
        hll_sketch_estimate(sketch).alias("accidents_estimate"),
    )


def store_monthly_sketches(warehouse: Warehouse, store: TableStore) -> None:
    """Write a sketch of the street IDs with accidents for each ``month``."""
    reports = require(warehouse.table(REPORTS, [REPORT_TIME]), REPORT_TIME)
    by_month = get_report_streets(warehouse, reports).groupBy(
        year(REPORT_TIME).alias("year"), month(REPORT_TIME).alias("month")
    )
    sketches = by_month.agg(
        count("*").alias("street_rows"),
        hll_sketch_agg(STREET_ID, SKETCH_BITS).alias("streets"),
    )
    store.replace(MONTHLY_SKETCHES, sketches)
    store.commit()


def streets_per_period(store: TableStore) -> DataFrame:
    """Merge stored sketches to estimate distinct accident streets by month, year and overall."""
    period_exprs = (
        "format_string('%04d-%02d', year, month), format_string('%04d', year), 'all'"
    )
    sketches = store.read(MONTHLY_SKETCHES).withColumn(
        "period", expr(f"explode(array({period_exprs}))")
    )
    return sketches.groupBy("period").agg(
        F.sum("street_rows").alias("street_rows"),
        hll_sketch_estimate(hll_union_agg("streets")).alias("streets_estimate"),
    )
