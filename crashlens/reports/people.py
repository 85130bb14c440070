"""Demographic and injury severity reports for people involved in accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, year

from crashlens.functions.records import (
    has_age_in_range,
    has_known_outcome,
    has_sex,
    is_yes_or_no,
    is_death,
    is_profiled_driver,
    is_yes,
    road_user,
)
from crashlens.model import (
    DEAD,
    INJURED,
    LICENCES,
    PEOPLE,
    REPORT_TIME,
    SEVERITY,
    UNHURT,
)
from crashlens.operators.frames import require
from crashlens.views import join_people_to_reports
from crashlens.warehouse import Warehouse

LICENCE = "categoria_habilitacao"


def road_user_severity(warehouse: Warehouse) -> DataFrame:
    """Count outcomes by road user type, sex and ten-year ``age_band`` (-1 if age is unknown)."""
    people = warehouse.table(
        PEOPLE, ["condutor", "sexo", "idade", "pedestre", "passageiro", SEVERITY]
    )
    outcomes = {"unhurt": UNHURT, "injured": INJURED, "dead": DEAD}
    outcome_counts = people.groupBy(
        road_user().alias("road_user"),
        when(has_sex(), col("sexo")).otherwise("unknown").alias("sex"),
        when(has_age_in_range(), expr("idade - idade % 10"))
        .otherwise(-1)
        .alias("age_band"),
    ).agg(
        count("*").alias("people"),
        *(
            expr(f"count_if({SEVERITY} = {code}) AS {name}")
            for name, code in outcomes.items()
        ),
    )
    return outcome_counts.withColumn(
        "unknown_outcome", expr(" - ".join(["people", *outcomes]))
    )


def seat_belt_odds_ratio(warehouse: Warehouse) -> DataFrame:
    """Compute the yearly odds ratio of death for unbelted versus belted vehicle occupants.

    The adjusted ratio uses the Mantel-Haenszel estimator, stratified by accident type and speed
    limit, to control for confounding if unbelted occupants also have more severe accidents.
    """
    strata_cols = ["tipo_acidente", "velocidade_permitida"]
    people = join_people_to_reports(
        warehouse,
        ["condutor", "passageiro", "cinto_seguranca", SEVERITY],
        [REPORT_TIME, *strata_cols],
    )
    is_occupant = is_yes("condutor") | is_yes("passageiro")
    occupants = people.filter(
        is_occupant & is_yes_or_no("cinto_seguranca") & has_known_outcome()
    )
    is_belted = is_yes("cinto_seguranca")
    is_dead = is_death()
    conditions = {
        "unbelted_dead": ~is_belted & is_dead,
        "unbelted_alive": ~is_belted & ~is_dead,
        "belted_dead": is_belted & is_dead,
        "belted_alive": is_belted & ~is_dead,
    }
    contingency_counts = (
        require(occupants, REPORT_TIME)
        .groupBy(year(REPORT_TIME).alias("accident_year"), *strata_cols)
        .agg(
            count("*").alias("n"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return contingency_counts.groupBy("accident_year").agg(
        *(F.sum(name).alias(name) for name in conditions),
        expr(
            """try_divide(1D * sum(unbelted_dead) * sum(belted_alive),
                          1D * sum(unbelted_alive) * sum(belted_dead)) AS crude_odds_ratio"""
        ),
        expr(
            """try_divide(sum(1D * unbelted_dead * belted_alive / n),
                          sum(1D * unbelted_alive * belted_dead / n)) AS adjusted_odds_ratio"""
        ),
    )


def driver_age_by_licence(warehouse: Warehouse) -> DataFrame:
    """Return driver count, mean age and exact age quartiles by licence category and sex.

    Quartiles are computed from an age histogram to avoid collecting or sorting each group's rows.
    """
    people = warehouse.table(PEOPLE, ["condutor", "sexo", "idade", LICENCE])
    age_histogram = (
        people.filter(is_profiled_driver()).groupBy(LICENCE, "sexo", "idade").count()
    )
    age_stats = age_histogram.groupBy(LICENCE, "sexo").agg(
        expr("sum(count) AS drivers"),
        expr("sum(idade * count) / sum(count) AS mean_age"),
        expr("percentile(idade, array(0.25D, 0.5D, 0.75D), count) AS quartiles"),
    )
    return age_stats.join(warehouse.table(LICENCES), LICENCE).selectExpr(
        LICENCE,
        "sexo",
        "descricao_habilitacao",
        "drivers",
        "mean_age",
        "quartiles[0] AS age_p25",
        "quartiles[1] AS age_p50",
        "quartiles[2] AS age_p75",
    )
