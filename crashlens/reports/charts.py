"""The three standard reports, including the sort positions and labels used in their charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_distinct, desc, expr, hour, lit

from crashlens.functions.numbers import rounded_rate
from crashlens.functions.records import DRIVING_AGES, SEXES, is_profiled_driver
from crashlens.model import (
    DEAD,
    PEOPLE,
    PERSON_NUMBER,
    REPORT_NUMBER,
    REPORT_TIME,
    REPORTS,
    STREET_NAME,
)
from crashlens.operators.frames import require, union_all
from crashlens.operators.ordering import position
from crashlens.runtime import run_in_parallel
from crashlens.sources.store import TableStore
from crashlens.views import (
    count_people_per_report,
    get_recorded_casualties,
    get_report_streets,
)
from crashlens.warehouse import StoredWarehouse, Warehouse

# Default thresholds for the standard reports. Chart labels are in Portuguese to match the data.
MIN_STREET_ACCIDENTS = 50
TOP_STREETS = 10
MIN_DRIVERS_EXCLUSIVE = 1000


def casualties_per_report(warehouse: Warehouse, fatal_code: int = DEAD) -> DataFrame:
    """Count people (``qtd_pessoas_total``) and deaths (``qtd_vitimas_fatais``) per report.

    Reports with no recorded people are excluded.
    """
    totals = count_people_per_report(warehouse, fatal_code=fatal_code)
    return totals.join(warehouse.table(REPORTS, []), REPORT_NUMBER).selectExpr(
        REPORT_NUMBER, "people AS qtd_pessoas_total", "deaths AS qtd_vitimas_fatais"
    )


def street_name_totals(
    warehouse: Warehouse, once_per_report: bool = False
) -> DataFrame:
    """Aggregate ``accidents``, ``people`` and ``deaths`` by street name.

    Each accident is counted once per distinct street name. Its people are counted for every
    occurrence of the name unless ``once_per_report`` is set. People and deaths are null if no
    people are recorded.
    """
    reports = get_recorded_casualties(warehouse)
    report_streets = require(
        get_report_streets(warehouse, reports, [STREET_NAME]), STREET_NAME
    )
    occurrences = report_streets.groupBy(
        REPORT_NUMBER, STREET_NAME, "people", "deaths"
    ).count()
    weight = "1" if once_per_report else "count"
    return occurrences.groupBy(STREET_NAME).agg(
        expr("count(*) AS accidents"),
        expr(f"sum({weight} * people) AS people"),
        expr(f"sum({weight} * deaths) AS deaths"),
    )


def street_ranking(
    warehouse: Warehouse,
    min_accidents: int = MIN_STREET_ACCIDENTS,
    top: int = TOP_STREETS,
    once_per_report: bool = False,
) -> DataFrame:
    """Return the top street names by accident count, with deaths per 100 people involved.

    Ties are broken by name in ascending order. People, deaths, rate and label are null for a name
    whose accidents have no recorded people.
    """
    sort_cols = [desc("accidents"), STREET_NAME]
    totals = street_name_totals(warehouse, once_per_report)
    top_streets = (
        totals.filter(f"accidents >= {min_accidents}").orderBy(*sort_cols).limit(top)
    )
    fatality_rate = rounded_rate("deaths", "people", per=100)
    label = concat(fatality_rate, lit("% letalidade ("), "deaths", lit(" óbitos)"))
    return top_streets.withColumn("position", position(*sort_cols)).select(
        STREET_NAME,
        expr("accidents AS total_acidentes"),
        expr("people AS total_pessoas_envolvidas"),
        expr("deaths AS total_vitimas_fatais"),
        fatality_rate.alias("taxa_letalidade_pct"),
        "position",
        label.alias("label"),
    )


def involvement_id() -> Column:
    """Concatenate the report number and person number, returning null if either is null.

    IDs can collide only when report numbers differ in length, e.g. ``('A1', 11)`` and
    ``('A11', 1)``.
    """
    return concat(REPORT_NUMBER, PERSON_NUMBER)


def driver_profile(
    warehouse: Warehouse,
    ages: tuple[int, int] = DRIVING_AGES,
    sexes: tuple[str, ...] = SEXES,
    more_than: int = MIN_DRIVERS_EXCLUSIVE,
    exact_identity: bool = False,
) -> DataFrame:
    """Return driver count, mean age and share for each sex with over ``more_than`` drivers.

    Drivers are counted by distinct ``involvement_id``. ``exact_identity`` relies on the table's
    primary key instead, which also avoids a shuffle.
    """
    people = warehouse.table(PEOPLE, ["condutor", "sexo", "idade"])
    count_expr = count("*") if exact_identity else count_distinct(involvement_id())
    totals_by_sex = (
        people.filter(is_profiled_driver(ages, sexes))
        .groupBy("sexo")
        .agg(
            count_expr.alias("drivers"),
            expr("sum(idade) AS years"),
            expr("count(*) AS rows"),
        )
        .filter(f"drivers > {more_than}")
        .withColumn("all_drivers", F.sum("drivers").over(Window.partitionBy()))
    )
    mean_age = rounded_rate("years", "rows", digits=1)
    label = concat(lit("Sexo "), "sexo", lit(": Média de "), mean_age, lit(" anos"))
    return totals_by_sex.select(
        "sexo",
        expr("drivers AS total_condutores_envolvidos"),
        mean_age.alias("idade_media"),
        rounded_rate("drivers", "all_drivers", per=100, digits=1).alias("share_pct"),
        position(desc("drivers"), "sexo").alias("position"),
        label.alias("label"),
    )


def lethality_by_hour(casualties: DataFrame) -> DataFrame:
    """Sum ``people`` and ``deaths`` by ``hora_dia`` and compute deaths per 1,000 people."""
    hourly_totals = casualties.groupBy("hora_dia").agg(
        expr("sum(people) AS total_pessoas"), expr("sum(deaths) AS obitos")
    )
    return hourly_totals.filter(
        "hora_dia IS NOT NULL AND total_pessoas > 0"
    ).withColumn(
        "letalidade_por_mil", rounded_rate("obitos", "total_pessoas", per=1000)
    )


def hourly_lethality(warehouse: Warehouse) -> DataFrame:
    """Return people, deaths and deaths per 1,000 people by hour, omitting hours with no people."""
    reports = warehouse.table(REPORTS, [REPORT_TIME]).withColumn(
        "hora_dia", hour(REPORT_TIME)
    )
    totals = lethality_by_hour(
        reports.join(count_people_per_report(warehouse), REPORT_NUMBER)
    )
    return totals.withColumn("position", position("hora_dia"))


STANDARD_REPORTS = {
    "street_ranking": street_ranking,
    "driver_profile": driver_profile,
    "hourly_lethality": hourly_lethality,
}

# Column mapping per chart: (category, bar or slice value, secondary measure, annotation).
_CHART_ROLES = {
    "street_ranking": (STREET_NAME, "total_acidentes", "taxa_letalidade_pct", "label"),
    "driver_profile": ("sexo", "total_condutores_envolvidos", "idade_media", "label"),
    "hourly_lethality": ("hora_dia", "total_pessoas", "letalidade_por_mil", "NULL"),
}


def publish_reports(
    spark: SparkSession, warehouse_dir: str, reports_dir: str
) -> dict[str, DataFrame]:
    """Run the standard reports on one warehouse snapshot and write them in a single commit."""
    warehouse = StoredWarehouse.open(spark, warehouse_dir)
    store = TableStore(spark, reports_dir)
    stored_reports = run_in_parallel(
        spark,
        lambda name: store.replace(name, STANDARD_REPORTS[name](warehouse)),
        STANDARD_REPORTS,
    )
    store.commit(warehouse_version=warehouse.store.version)
    return dict(zip(STANDARD_REPORTS, stored_reports))


def chart_series(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports into one long-format table for plotting."""
    return union_all(
        reports[name].selectExpr(
            f"'{name}' AS report",
            "position",
            f"STRING({category}) AS category",
            f"{total} AS total",
            f"{measure} AS measure",
            f"STRING({label}) AS label",
        )
        for name, (category, total, measure, label) in _CHART_ROLES.items()
    )
