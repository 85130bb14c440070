"""Street-level models: expected accident counts and clustering by accident profile."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    expr,
    hour,
    isnotnull,
    lit,
    struct,
    var_pop,
    when,
)

from crashlens.functions.constants import constant_map
from crashlens.functions.records import is_yes
from crashlens.functions.times import is_night
from crashlens.model import REPORT_NUMBER, REPORT_TIME, STREET_ID, STREET_NAME, STREETS
from crashlens.models.rules import factor, with_vehicle_factors
from crashlens.operators.centres import fit_k_means
from crashlens.operators.joins import lookup_join
from crashlens.runtime import materialize
from crashlens.views import (
    accidents,
    get_distinct_report_streets,
    count_people_per_report,
)
from crashlens.warehouse import Warehouse

# Smooth each street's profile toward the city's by adding this many average accidents.
PRIOR_ACCIDENTS = 10


def street_expected_accidents(warehouse: Warehouse) -> DataFrame:
    """Estimate each street's expected accident count, so random spikes do not drive priorities.

    Empirical Bayes shrinks each count toward the mean of its street type. Shrinkage is complete
    when the variance is at most the mean (Poisson noise), and decreases with overdispersion.
    """
    counts = (
        get_distinct_report_streets(warehouse)
        .groupBy(STREET_ID)
        .agg(F.count("*").alias("accidents"))
    )
    streets = warehouse.table(STREETS, ["tipo_logradouro"]).join(
        counts, STREET_ID, "left"
    )
    # Wrap the street type in a struct to make the join key null-safe.
    streets = materialize(streets.fillna(0, ["accidents"])).withColumn(
        "peers", struct("tipo_logradouro")
    )
    peer_stats = streets.groupBy("peers").agg(
        avg("accidents").alias("peer_mean"), var_pop("accidents").alias("variance")
    )
    shrinkage = "IF(variance > peer_mean, peer_mean / variance, 1D)"
    return lookup_join(streets, materialize(peer_stats), ["peers"]).selectExpr(
        STREET_ID,
        "tipo_logradouro",
        "accidents",
        "peer_mean",
        f"{shrinkage} AS peer_weight",
        f"{shrinkage} * peer_mean + (1 - {shrinkage}) * accidents AS expected_accidents",
    )


def _build_accident_features(warehouse: Warehouse) -> DataFrame:
    """Build each report's ``items``: accident type, time of day, vehicle types and outcome."""
    totals = count_people_per_report(
        warehouse, ["pedestre"], {"pedestrians": is_yes("pedestre")}
    )
    time_of_day = (
        when(is_night(REPORT_TIME), "night")
        .when(hour(REPORT_TIME).isin(6, 7, 8, 17, 18, 19), "rush")
        .when(isnotnull(REPORT_TIME), "day")
    )
    reports = accidents(warehouse, [REPORT_TIME, "tipo_acidente"], totals).withColumn(
        "hours", time_of_day
    )
    outcomes = (
        "IF(deaths > 0, 'fatal', NULL)",
        "IF(pedestrians > 0, 'pedestrian', NULL)",
    )
    features_df = with_vehicle_factors(
        warehouse, reports, factor("tipo_acidente"), factor("hours"), *outcomes
    )
    return features_df.select(REPORT_NUMBER, "items")


def _build_street_features(warehouse: Warehouse) -> tuple[DataFrame, list[str]]:
    """Return each street's deviations from the citywide feature rates, and the feature names.

    Deviations are scaled by the feature's standard deviation, with the variance floored at 0.05
    (a rate of about one in twenty). Otherwise single outlier accidents would dominate.
    """
    reports = materialize(_build_accident_features(warehouse))
    total = reports.count()
    frequencies = (
        reports.select(explode("items").alias("trait")).groupBy("trait").count()
    )
    city_rates = {
        feature: count / total for feature, count in sorted(frequencies.collect())
    }
    # Append an empty-string sentinel to every accident; its count is the street's accident total.
    exploded = get_distinct_report_streets(warehouse, reports).selectExpr(
        STREET_ID, "explode(array_append(items, '')) AS trait"
    )
    counts = expr("map_from_entries(collect_list(struct(trait, count))) AS counts")
    streets = (
        exploded.groupBy(STREET_ID, "trait").count().groupBy(STREET_ID).agg(counts)
    )
    excess = "coalesce(counts[city.key], 0) - city.value * counts['']"
    stddev = "sqrt(greatest(city.value * (1 - city.value), 0.05D))"
    deviation = f"({excess}) / (counts[''] + {PRIOR_ACCIDENTS}) / {stddev}"
    profiles = streets.withColumn(
        "shares", constant_map(city_rates or {"": 1}, "DOUBLE")
    ).selectExpr(
        STREET_ID,
        "counts[''] AS accidents",
        f"transform(map_entries(shares), city -> {deviation}) AS mix",
    )
    return profiles, list(city_rates)


def _describe_cluster(centre: np.ndarray, feature_names: list[str]) -> str:
    top_features = [
        feature_names[i] for i in np.argsort(-centre)[:3] if centre[i] >= 0.05
    ]
    return ", ".join(top_features) or "city average"


def _cluster_streets(
    streets: DataFrame, kinds: int, seed: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the streets with their cluster in ``prediction``, and the cluster centres."""
    if streets.isEmpty():
        return streets.withColumn("prediction", lit(0)), []
    vectors = streets.withColumn("features", array_to_vector(col("mix")))
    model = fit_k_means(vectors, [STREET_ID], "evidence", kinds, seed, tolerance=5e-3)
    return model.transform(vectors), model.clusterCenters()


def street_typology(warehouse: Warehouse, kinds: int = 6, seed: int = 0) -> DataFrame:
    """Cluster streets with k-means on their accident types, hours, vehicles and outcomes.

    Every street with an accident gets a cluster number, ``kind``, ranked by descending size.
    ``kind_traits`` lists the cluster's overrepresented features, to help choose interventions.
    ``evidence``, from 0 to 1, is the weight of a street's own accidents against the citywide prior
    in its profile. It is also the street's sample weight in k-means.
    """
    profiles, feature_names = _build_street_features(warehouse)
    evidence = expr(f"accidents / (accidents + {PRIOR_ACCIDENTS})")
    assigned, centres = _cluster_streets(
        materialize(profiles.withColumn("evidence", evidence)), kinds, seed
    )
    assigned = materialize(
        assigned.select(STREET_ID, "accidents", "evidence", "prediction")
    )
    cluster_sizes = (
        assigned.groupBy("prediction").count().orderBy(desc("count"), "prediction")
    )
    cluster_info = {
        cluster: {
            "kind": rank,
            "traits": _describe_cluster(centres[cluster], feature_names),
            "streets": size,
        }
        for rank, (cluster, size) in enumerate(cluster_sizes.take(kinds), start=1)
    }
    cluster_map = constant_map(
        cluster_info, "STRUCT<kind: INT, traits: STRING, streets: BIGINT>"
    )
    enriched = assigned.withColumn(
        "entry", cluster_map[col("prediction").cast("string")]
    )
    return enriched.join(warehouse.table(STREETS, [STREET_NAME]), STREET_ID).selectExpr(
        STREET_ID,
        STREET_NAME,
        "accidents",
        "evidence",
        "entry.kind",
        "entry.traits AS kind_traits",
        "entry.streets AS kind_streets",
    )
