"""Drill-down queries that run directly on the feed tables in a data directory.

Each exposes an intermediate result of the load or of a standard report, so that an unexpected
metric can be traced back to its source records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    lit,
    nullif,
    when,
)

from crashlens import model, views
from crashlens.functions.numbers import rounded_rate
from crashlens.functions.records import (
    DRIVING_AGES,
    has_age_in_range,
    has_sex,
    is_death,
    is_profiled_driver,
    is_yes,
    road_user,
)
from crashlens.functions.times import parse_time, has_seconds
from crashlens.model import (
    DISTRICT,
    PEOPLE,
    RECEIVED_AT,
    REPORT_NUMBER,
    REPORT_STREETS,
    REPORT_TIME,
    REPORTS,
    SEVERITY,
    STREET_ID,
    STREET_NAME,
    VEHICLES,
)
from crashlens.operators.dedupe import column_max_per_key, deduplicate_by_key
from crashlens.operators.frames import require
from crashlens.reports import charts
from crashlens.sources.feeds import read_raw_feed
from crashlens.warehouse import FeedWarehouse

_open_warehouse = FeedWarehouse.open


# Load steps


def parsed_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw accident timestamp and its parsed value. Seconds are optional."""
    raw_df = read_raw_feed(spark, data_dir, model.REPORT_FEED)
    return raw_df.select(
        REPORT_NUMBER, REPORT_TIME, parse_time(REPORT_TIME).alias("read_as")
    )


def report_times_with_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``parsed_report_times``, with a null parsed value if the raw value has no seconds."""
    time_with_seconds = when(has_seconds(REPORT_TIME), col("read_as"))
    return parsed_report_times(spark, data_dir).withColumn("read_as", time_with_seconds)


def used_location_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location feed without its unused columns."""
    return (
        _open_warehouse(spark, data_dir)
        .staged(model.LOCATION_FEED)
        .select(*model.LOCATION_FEED.columns)
    )


def licence_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source rows for the licence table, mapped to its schema."""
    return _open_warehouse(spark, data_dir).offered(model.LICENCES)


def vehicles_with_complete_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source vehicle rows with a non-null report number and sequence number."""
    return require(_open_warehouse(spark, data_dir).offered(VEHICLES), *VEHICLES.key)


def vehicle_versions_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct source vehicle rows that match a loaded report."""
    warehouse = _open_warehouse(spark, data_dir)
    versions_df = warehouse.offered(VEHICLES).distinct()
    return warehouse.drop_orphans(VEHICLES, versions_df, warehouse.table(REPORTS, []))


def distinct_report_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source report-street rows, dropping exact duplicates but keeping key conflicts."""
    return _open_warehouse(spark, data_dir).offered(REPORT_STREETS).distinct()


def latest_vehicle_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest received record per vehicle, for comparison with the loaded version."""
    staged_df = (
        _open_warehouse(spark, data_dir)
        .staged(VEHICLES.feed)
        .select(*VEHICLES.columns, RECEIVED_AT)
    )
    return deduplicate_by_key(staged_df, VEHICLES.key, prefer=[f"{RECEIVED_AT} DESC"])


def street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name used for each street id in the ranking."""
    return _open_warehouse(spark, data_dir).table(model.STREETS, [STREET_NAME])


def streets_with_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street table with each street's latest received time, to identify stale ids."""
    streets = model.STREETS
    staged_df = (
        _open_warehouse(spark, data_dir)
        .staged(streets.feed)
        .select(*streets.columns, RECEIVED_AT)
    )
    return column_max_per_key(staged_df, streets.key)


# Street ranking drill-downs


def streets_of_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report-street row with its accident time and street name."""
    warehouse = _open_warehouse(spark, data_dir)
    report_streets_df = views.get_report_streets(
        warehouse, warehouse.table(REPORTS, [REPORT_TIME]), [STREET_NAME]
    )
    return report_streets_df.select(
        REPORT_NUMBER, "seq_logradouros", REPORT_TIME, STREET_ID, STREET_NAME
    )


def reports_with_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people and death counts per report; null for reports with no person records."""
    return views.get_recorded_casualties(_open_warehouse(spark, data_dir))


def accidents_per_street_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accidents per street id, before ids that share a name are merged."""
    by_street = views.get_distinct_report_streets(
        _open_warehouse(spark, data_dir)
    ).groupBy(STREET_ID)
    return by_street.agg(count("*").alias("accidents"))


def streets_eligible_for_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all street names that meet the minimum accident count for ranking."""
    totals_df = charts.street_name_totals(_open_warehouse(spark, data_dir))
    return totals_df.filter(col("accidents") >= charts.MIN_STREET_ACCIDENTS)


def street_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per 100 people by street name; null for streets with no person records."""
    totals_df = charts.street_name_totals(_open_warehouse(spark, data_dir))
    return totals_df.withColumn(
        "lethality_pct", rounded_rate("deaths", "people", per=100)
    )


def deadliest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten street names ranked by deaths instead of accidents."""
    totals_df = charts.street_name_totals(_open_warehouse(spark, data_dir))
    return totals_df.orderBy(desc("deaths"), STREET_NAME).limit(charts.TOP_STREETS)


def street_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label for each bar in the street chart."""
    return charts.street_ranking(_open_warehouse(spark, data_dir)).select(
        STREET_NAME, "label"
    )


def district_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per-report casualty counts by district; null for districts with no person records."""
    by_district = views.get_recorded_casualties(
        _open_warehouse(spark, data_dir), [DISTRICT]
    ).groupBy(DISTRICT)
    return by_district.agg(*views.build_casualty_aggregates())


def districts_by_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``district_casualties`` sorted by accident count, descending."""
    return district_casualties(spark, data_dir).orderBy(desc("accidents"), DISTRICT)


def accident_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by number of people using SQL. Catch-all reports appear as outliers."""
    return spark.sql(
        """
        WITH sized AS (
            SELECT count(*) AS people, count_if(cod_severidade = :dead) > 0 AS fatal
            FROM {people} GROUP BY numero_boletim),
        sizes AS (
            SELECT people, count(*) AS accidents, count_if(fatal) AS fatal_accidents
            FROM sized GROUP BY people)
        SELECT *, people * accidents AS total_people FROM sizes
        """,
        args={"dead": model.DEAD},
        people=_open_warehouse(spark, data_dir).table(PEOPLE, [SEVERITY]),
    )


# Driver profile drill-downs


def people_driving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people flagged as drivers. Padded or lower-case flags do not match."""
    return _open_warehouse(spark, data_dir).table(PEOPLE).filter(is_yes("condutor"))


def people_of_driving_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people aged 16 to 95, inclusive."""
    return (
        _open_warehouse(spark, data_dir)
        .table(PEOPLE, ["idade"])
        .filter(has_age_in_range(DRIVING_AGES))
    )


def people_of_recorded_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose sex is exactly ``M`` or ``F``."""
    return _open_warehouse(spark, data_dir).table(PEOPLE, ["sexo"]).filter(has_sex())


def _profiled_drivers(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    people_df = _open_warehouse(spark, data_dir).table(
        PEOPLE, ["condutor", "sexo", "idade", *attributes]
    )
    return people_df.filter(is_profiled_driver())


def involvement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's involvement id, which the driver profile uses for distinct counts."""
    people_df = _open_warehouse(spark, data_dir).table(PEOPLE, [])
    return people_df.withColumn("involvement_id", charts.involvement_id())


def involvement_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers and distinct ids by sex. The driver profile undercounts by the difference."""
    by_sex = _profiled_drivers(spark, data_dir).groupBy("sexo")
    return by_sex.agg(
        count("*").alias("drivers"),
        count_distinct(charts.involvement_id()).alias("ids"),
    )


def common_licence_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence categories whose driver count exceeds the profile's group size threshold."""
    licence_key = model.LICENCES.key[0]
    by_licence = _profiled_drivers(spark, data_dir, licence_key).groupBy(licence_key)
    counts_df = by_licence.agg(count("*").alias("drivers"))
    return counts_df.filter(col("drivers") > charts.MIN_DRIVERS_EXCLUSIVE)


def _ages_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    people_df = _open_warehouse(spark, data_dir).table(
        PEOPLE, ["condutor", "pedestre", "passageiro", "idade"]
    )
    return people_df.select(road_user().alias("road_user"), "idade")


def recorded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and non-null ages by role."""
    by_role = _ages_by_role(spark, data_dir).groupBy("road_user")
    return by_role.agg(count("*").alias("people"), count("idade").alias("with_age"))


def mean_age_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean age by role, excluding unknown ages."""
    by_role = (
        _ages_by_role(spark, data_dir).filter(has_age_in_range()).groupBy("road_user")
    )
    return by_role.agg(avg("idade").alias("mean_age"))


def driver_ages_before_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age sum, driver count and rounded mean age by sex for the driver profile."""
    by_sex = _profiled_drivers(spark, data_dir).groupBy("sexo")
    totals_df = by_sex.agg(
        F.sum("idade").alias("total_years"), count("*").alias("drivers")
    )
    return totals_df.withColumn(
        "mean_age", rounded_rate("total_years", "drivers", digits=1)
    )


def driver_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver count and percentage by sex shown in the pie chart."""
    profile_df = charts.driver_profile(_open_warehouse(spark, data_dir))
    return profile_df.select("sexo", "total_condutores_envolvidos", "share_pct")


def driver_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legend labels for the pie chart."""
    return charts.driver_profile(_open_warehouse(spark, data_dir)).select(
        "sexo", "label"
    )


# Hourly lethality drill-downs


def accident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's hour of day; null if its timestamp could not be parsed."""
    reports_df = _open_warehouse(spark, data_dir).table(REPORTS, [REPORT_TIME])
    return reports_df.withColumn("hora_dia", hour(REPORT_TIME))


def people_with_accident_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with their severity and accident time."""
    return views.join_people_to_reports(
        _open_warehouse(spark, data_dir), [SEVERITY], [REPORT_TIME]
    )


def death_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 death indicator per person. Unknown severity maps to 0."""
    people_df = _open_warehouse(spark, data_dir).table(PEOPLE, [SEVERITY])
    return people_df.withColumn("deaths", when(is_death(), 1).otherwise(0))


def deaths_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and deaths for each raw value of the sex column."""
    by_sex = (
        _open_warehouse(spark, data_dir)
        .table(PEOPLE, ["sexo", SEVERITY])
        .groupBy("sexo")
    )
    return by_sex.agg(count("*").alias("people"), count_if(is_death()).alias("deaths"))


def accidents_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per hour, with or without people. Invalid timestamps are grouped under null."""
    return (
        accident_hours(spark, data_dir)
        .groupBy("hora_dia")
        .agg(count("*").alias("accidents"))
    )


def hours_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``accidents_per_hour`` sorted by hour, excluding the null hour."""
    return require(accidents_per_hour(spark, data_dir), "hora_dia").orderBy("hora_dia")


def hour_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's position on the chart axis, which skips hours with no person records."""
    return charts.hourly_lethality(_open_warehouse(spark, data_dir)).select(
        "hora_dia", "position"
    )


# Coded report values


def recorded_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's speed limit, replacing the "not recorded" sentinel (0) with null."""
    reports_df = _open_warehouse(spark, data_dir).table(
        REPORTS, ["velocidade_permitida"]
    )
    return reports_df.withColumn("speed_limit", nullif("velocidade_permitida", lit(0)))


def positions_in_whole_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each report's coordinates to integers for mapping tools; null on overflow."""
    reports_df = _open_warehouse(spark, data_dir).table(REPORTS, model.COORDINATES)
    x, y = (F.round(axis).try_cast("int") for axis in model.COORDINATES)
    return reports_df.select(REPORT_NUMBER, x.alias("metres_x"), y.alias("metres_y"))
