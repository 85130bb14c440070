"""Cluster bootstrap confidence intervals for the hourly fatality rate.

Outcomes within an accident are correlated, so intervals that treat people as independent are too
narrow. This module uses a Poisson bootstrap over whole accidents: each accident gets a Poisson(1)
weight per resample. The n accidents with the same hour, people and deaths have a combined
Poisson(n) weight, so the data is scanned once and only its histogram is resampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile, stddev

from crashlens.functions.numbers import rounded_rate
from crashlens.model import REPORT_TIME
from crashlens.operators.frames import require
from crashlens.views import accidents
from crashlens.warehouse import Warehouse


def _draw(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Append each histogram bin's resampled counts, seeded per bin so retries are deterministic."""
    for batch in batches:
        draws = [
            np.random.default_rng([seed, hour, people, deaths]).poisson(
                count, resamples
            )
            for hour, people, deaths, count in zip(*batch.to_pydict().values())
        ]
        yield batch.append_column("draws", pa.array(draws, pa.list_(pa.int64())))


def hourly_lethality_intervals(
    warehouse: Warehouse, confidence: float = 0.95, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Return each hour's fatality rate with a bootstrap standard error and percentile interval."""
    accidents_df = require(accidents(warehouse, [REPORT_TIME]), REPORT_TIME).filter(
        "people > 0"
    )
    histogram_df = accidents_df.groupBy(
        F.hour(REPORT_TIME).alias("hora_dia"), "people", "deaths"
    ).count()
    resampled_df = histogram_df.mapInArrow(
        partial(_draw, resamples=resamples, seed=seed),
        "hora_dia INT, people BIGINT, deaths BIGINT, count BIGINT, draws ARRAY<BIGINT>",
    )
    rates_df = (
        resampled_df.selectExpr("*", "posexplode(draws) AS (resample, drawn)")
        .groupBy("hora_dia", "resample")
        .agg(
            expr("sum(count) AS accidents"),
            expr("sum(count * people) AS total_pessoas"),
            expr("sum(count * deaths) AS obitos"),
            expr(
                "try_divide(1000D * sum(drawn * deaths), sum(drawn * people)) AS rate"
            ),
        )
    )
    tail_prob = (1 - confidence) / 2
    fatality_rate = rounded_rate("obitos", "total_pessoas", per=1000).alias(
        "letalidade_por_mil"
    )
    return rates_df.groupBy(
        "hora_dia", "accidents", "total_pessoas", "obitos", fatality_rate
    ).agg(
        percentile("rate", tail_prob).alias("low_per_1000"),
        percentile("rate", 1 - tail_prob).alias("high_per_1000"),
        stddev("rate").alias("standard_error"),
        F.count("rate").alias("resamples"),
    )
