"""Evaluate models on held-out years, on synthetic data, or against reference implementations."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crashlens.crosscheck import statement
from crashlens.model import PEOPLE_FEED, REPORT_FEED
from crashlens.models import bootstrap, forecast, people, queries, streets
from crashlens.spatial.queries import rescue_base_placement
from crashlens.warehouse import FeedWarehouse
from tests.support import (
    assert_same_rows,
    make_records,
    collect_sorted_rows,
    run_sql,
    write_data,
)

PEOPLE_IN_ACCIDENTS = "envolvidos JOIN boletins USING (numero_boletim)"


def select(data_dir, sql):
    return run_sql(data_dir, statement(sql))[1]


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def transform_feed(feeds, feed, transform):
    """Return a warehouse over the same feeds with ``transform`` applied to ``feed``."""
    return FeedWarehouse(
        feeds.spark,
        lambda f: transform(feeds.staged(f)) if f is feed else feeds.staged(f),
    )


@pytest.fixture(scope="module")
def two_years(spark, tmp_path_factory):
    """Build one training and one test accident, with pedestrians older and more likely to die."""
    rng = Random(0)
    reports = make_records(
        "numero_boletim data_hora_boletim tipo_acidente",
        ("PAST", "31/12/2021 23:59", "SEEN"),
        ("LATER", "1/1/2022 0:00", "UNSEEN"),
    )
    rows = make_records(
        "numero_boletim num_envolvido pedestre idade cod_severidade",
        *(
            (
                report,
                n,
                pedestrian_flag,
                age + rng.randrange(9),
                2 if rng.random() < risk else 1,
            )
            for report in ("PAST", "LATER")
            for n, (pedestrian_flag, age, risk) in enumerate(
                [("S", 60, 0.4), (None, 20, 0.05)] * 200
            )
        ),
    )
    return FeedWarehouse.open(
        spark, write_data(tmp_path_factory.mktemp("years"), reports, people=rows)
    )


def test_death_risk_meets_auc_and_calibration_targets_on_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = to_pandas(queries.death_risk_model(spark, data_dir))
    expected_sql = f"""SELECT numero_boletim, num_envolvido, cod_severidade = 2
        FROM {PEOPLE_IN_ACCIDENTS}
        WHERE cod_severidade IN (1, 2, 3) AND year(data_hora_boletim) >= 2022"""
    assert_same_rows(
        predictions.iloc[:, :3].itertuples(index=False), select(data_dir, expected_sql)
    )
    deaths = predictions.died.sum()
    survivors = (~predictions.died).sum()
    roc_auc = (
        predictions.probability.rank()[predictions.died].mean() - (deaths + 1) / 2
    ) / survivors
    assert roc_auc >= 0.77
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.sum() == pytest.approx(deaths, rel=0.2)


def test_age_imputation_beats_mean_baseline_on_holdout(spark, sample_dir):
    predictions = to_pandas(queries.impute_missing_age(spark, sample_dir))
    expected_sql = f"""SELECT numero_boletim, num_envolvido FROM {PEOPLE_IN_ACCIDENTS}
        WHERE (idade BETWEEN 1 AND 109) IS NOT TRUE OR year(data_hora_boletim) >= 2022"""
    assert_same_rows(
        predictions.iloc[:, :2].itertuples(index=False),
        select(sample_dir, expected_sql),
    )
    baseline_sql = f"""SELECT avg(idade) FROM {PEOPLE_IN_ACCIDENTS}
        WHERE idade BETWEEN 1 AND 109 AND year(data_hora_boletim) < 2022"""
    [(mean_age,)] = select(sample_dir, baseline_sql)
    mse = ((predictions.estimated_age - predictions.known_age) ** 2).mean()
    assert mse <= 0.96 * ((mean_age - predictions.known_age) ** 2).mean()
    assert predictions.estimated_age.between(1, 109).all()


@pytest.mark.parametrize(
    ("model", "answer"),
    [(people.death_risk, "cod_severidade"), (people.estimate_ages, "idade")],
)
def test_holdout_labels_do_not_leak_into_predictions(two_years, model, answer):
    masked_label = expr(f"IF(numero_boletim = 'LATER', 3, {answer})")
    masked_feeds = transform_feed(
        two_years, PEOPLE_FEED, lambda df: df.withColumn(answer, masked_label)
    )
    predictions, masked_predictions = (
        [(row[1], row[3]) for row in model(source).collect()]
        for source in (two_years, masked_feeds)
    )
    assert_same_rows(predictions, masked_predictions)
    (_, pedestrian_prediction), (_, non_pedestrian_prediction) = sorted(predictions)[:2]
    assert pedestrian_prediction > 2 * non_pedestrian_prediction


def test_odds_ratios_match_reference_newton_fit(spark, sample_dir):
    terms = {
        "intercept": "1",
        "age_decades": "idade / 10",
        "speed_tens": "velocidade_permitida / 10",
        "night": "hour(data_hora_boletim) IN (22, 23, 0, 1, 2, 3, 4, 5)",
        "pedestrian": "(pedestre = 'S') IS TRUE",
        "belted": "(cinto_seguranca = 'S') IS TRUE",
        "drunk": "(embriaguez = 'S') IS TRUE",
        "male": "(sexo = 'M') IS TRUE",
    }
    training_sql = f"""SELECT cod_severidade = 2, {", ".join(terms.values())} FROM {PEOPLE_IN_ACCIDENTS}
        WHERE cod_severidade IN (1, 2, 3) AND idade BETWEEN 1 AND 109
            AND velocidade_permitida BETWEEN 10 AND 120 AND data_hora_boletim IS NOT NULL"""
    data = np.array(select(sample_dir, training_sql), dtype=float)
    labels, features, weights = data[:, 0], data[:, 1:], np.zeros(len(terms))
    for _ in range(25):
        risk = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (risk * (1 - risk)) @ features, features.T @ (labels - risk)
        )
    expected = [
        (term, ratio, len(data)) for term, ratio in zip(terms, np.exp(weights).tolist())
    ]
    assert_same_rows(
        queries.death_odds_regression(spark, sample_dir).collect(), expected
    )


@pytest.mark.parametrize(("scale", "limit"), [("sf0.001", 1.05), ("sf0.1", 0.95)])
def test_forecast_error_is_bounded_relative_to_prior_year_mean(
    spark, data_root, scale, limit
):
    data_dir = f"{data_root}/{scale}"
    predictions = to_pandas(queries.district_accident_forecast(spark, data_dir))
    baseline_sql = """SELECT cod_regional, count(*) FILTER (year(data_hora_boletim) = 2022) / 365
        FROM boletins WHERE year(data_hora_boletim) < 2023 AND cod_regional IS NOT NULL
        GROUP BY ALL"""
    baseline = dict(select(data_dir, baseline_sql))
    assert predictions.groupby(
        "cod_regional"
    ).accident_day.nunique().to_dict() == dict.fromkeys(baseline, 365)
    assert (predictions.forecast >= 0).all()
    baseline_error = (
        (predictions.cod_regional.map(baseline) - predictions.accidents) ** 2
    ).sum()
    assert (
        (predictions.forecast - predictions.accidents) ** 2
    ).sum() <= limit * baseline_error


def test_forecast_ignores_data_from_forecast_year(spark, awkward_dir):
    feeds = FeedWarehouse.open(spark, awkward_dir)
    training_feeds = transform_feed(
        feeds, REPORT_FEED, lambda df: df.where("year(data_hora_boletim) < 2023")
    )
    forecasts = (
        forecast.district_accident_forecast(source)
        for source in (feeds, training_feeds)
    )
    assert_same_rows(*(df.drop("accidents").collect() for df in forecasts))


def forecast_total(spark, output_dir, days):
    """Return the annual forecast total for one district with an accident on each given day."""
    rows = (
        (str(n), f"{d.day}/{d.month}/{d.year:04} 12:00", 1) for n, d in enumerate(days)
    )
    data_dir = write_data(
        output_dir, make_records("numero_boletim data_hora_boletim cod_regional", *rows)
    )
    return (
        queries.district_accident_forecast(spark, data_dir)
        .agg(F.sum("forecast"))
        .first()[0]
    )


def list_days_since(start_date):
    return [
        start_date + timedelta(n) for n in range((date(2023, 1, 1) - start_date).days)
    ]


def test_forecast_includes_first_day_of_twelve_year_history(spark, tmp_path):
    days = list_days_since(date(2011, 1, 1))
    assert forecast_total(spark, tmp_path / "level", days) == pytest.approx(365)
    assert forecast_total(spark, tmp_path / "falling", days + days[:1] * 10) < 364.5


@pytest.mark.parametrize("stray", [[], [date(2012, 6, 1)], [date(1022, 6, 1)]])
def test_short_history_or_outlier_date_causes_no_spurious_trend(spark, tmp_path, stray):
    days = list_days_since(date(2016, 1, 1) if stray else date(2022, 12, 1))
    assert forecast_total(spark, tmp_path, days + stray) == pytest.approx(365, rel=0.02)


def test_models_learn_rare_category_effects_in_high_cardinality_feature(
    spark, tmp_path
):
    # Each common licence occurs with both sexes, so it spans more groups than the two rare ones.
    common_rows = [(f"L{n}", sex, 30, 1) for n in range(4_200) for sex in "MF"]
    rare_rows = [("AGED", "M", 80, 1), ("RISKY", "M", None, 2)] * 40
    train_rows = [("PAST", n, *row) for n, row in enumerate(common_rows + rare_rows)]
    test_rows = [
        ("LATER", n, category, "M", 50, 1)
        for n, category in enumerate(["AGED", "RISKY", "UNSEEN"])
    ]
    columns = (
        "numero_boletim num_envolvido categoria_habilitacao sexo idade cod_severidade"
    )
    report_times = ("PAST", "1/1/2020 0:00"), ("LATER", "1/1/2023 0:00")
    reports = make_records("numero_boletim data_hora_boletim", *report_times)
    data_dir = write_data(
        tmp_path, reports, people=make_records(columns, *train_rows, *test_rows)
    )
    aged, _, unseen, *_ = sorted(queries.impute_missing_age(spark, data_dir).collect())
    # With 40 observed ages and a prior weight of 20, the effect shrinks to 2/3 of the age gap.
    assert aged.estimated_age - unseen.estimated_age == pytest.approx(
        50 * 2 / 3, rel=0.02
    )
    _, risky, unseen = sorted(queries.death_risk_model(spark, data_dir).collect())
    assert risky.probability > 3 * unseen.probability


def test_rescue_bases_approximate_known_optimum(spark, tmp_path):
    # Twenty highly imbalanced clusters, with every accident 50 m from its cluster centre.
    true_centres = [
        (600_000 + 3_000 * (n % 5), 7_800_000 + 2_000 * (n // 5)) for n in range(20)
    ]
    points = [
        (x + dx, y + dy)
        for size, (x, y) in enumerate(true_centres, start=1)
        for dx, dy in [(30, 40), (-30, -40), (50, 0), (-50, 0)] * size**2
    ]
    rows = ((str(n), *point) for n, point in enumerate(points))
    data_dir = write_data(
        tmp_path, make_records("numero_boletim coordenada_x coordenada_y", *rows)
    )
    bases = to_pandas(rescue_base_placement(spark, data_dir)).sort_values("base_id")
    assert (bases.accidents * bases.rms_metres**2).sum() <= 1.5 * len(points) * 50**2
    centre_errors = np.hypot(
        *(bases[["base_x", "base_y"]].to_numpy() - sorted(true_centres)).T
    )
    assert (centre_errors <= 0.1 * bases.rms_metres + 1).all()


def test_rescue_bases_converge_to_good_local_optimum(spark, sample_dir):
    bases = to_pandas(rescue_base_placement(spark, sample_dir)).sort_values(
        ["base_x", "base_y"]
    )
    assert bases.base_id.tolist() == list(range(1, 21))
    points = np.array(select(sample_dir, "SELECT x / 100, y / 100 FROM located_rows"))

    def compute_squared_distances(centres):
        return ((points[:, None] - centres[None]) ** 2).sum(axis=2)

    squared_distances = compute_squared_distances(
        bases[["base_x", "base_y"]].to_numpy()
    )
    for cluster_id, base in enumerate(bases.itertuples()):
        in_cluster = squared_distances.argmin(axis=1) == cluster_id
        assert base.accidents == in_cluster.sum() > 0
        assert base.rms_metres == pytest.approx(
            np.sqrt(squared_distances[in_cluster, cluster_id].mean())
        )
        centre_error = np.hypot(
            *(points[in_cluster].mean(axis=0) - (base.base_x, base.base_y))
        )
        assert centre_error <= 0.1 * base.rms_metres + 1

    centres = np.random.default_rng(0).choice(
        np.unique(points, axis=0), 20, replace=False
    )
    for _ in range(60):
        assignments = compute_squared_distances(centres).argmin(axis=1)
        centres = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in set(assignments)
            ]
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= 1.05 * compute_squared_distances(centres).min(axis=1).sum()
    )


def test_bootstrap_intervals_widen_when_deaths_are_clustered(spark, tmp_path):
    # Both hours have 400 five-person accidents and 200 deaths: one death per fatal accident at
    # 1:00 and five at 2:00.
    accident_keys = [(hour, n) for hour in (1, 2) for n in range(400)]
    reports = make_records(
        "numero_boletim data_hora_boletim",
        *((f"{h}-{n}", f"1/1/2020 {h}:00") for h, n in accident_keys),
    )
    rows = make_records(
        "numero_boletim num_envolvido cod_severidade",
        *(
            (
                f"{hour}-{n}",
                person,
                2 if (n < 40 if hour == 2 else n < 200 and person == 0) else None,
            )
            for hour, n in accident_keys
            for person in range(5)
        ),
    )
    feeds = FeedWarehouse.open(spark, write_data(tmp_path, reports, people=rows))
    intervals_df = bootstrap.hourly_lethality_intervals(feeds)
    unclustered, clustered = sorted(intervals_df.collect())
    for interval, stddev_per_accident in ((unclustered, 0.5), (clustered, 1.5)):
        expected_error = 1000 * stddev_per_accident / 5 / np.sqrt(400)
        assert interval[1:5] == (400, 2000, 200, 100.0)
        assert interval.standard_error == pytest.approx(expected_error, rel=0.1)
        assert interval.low_per_1000 < 100 < interval.high_per_1000
        assert interval.high_per_1000 - interval.low_per_1000 == pytest.approx(
            3.92 * expected_error, rel=0.15
        )
    assert_same_rows(
        bootstrap.hourly_lethality_intervals(feeds).collect(), [unclustered, clustered]
    )


def test_street_typology_recovers_synthetic_clusters(spark, tmp_path):
    rng = Random(0)
    profiles = [("REAR", 8, 1)] * 12 + [("RUN_OVER", 23, 1)] * 8 + [("FALL", 14, 2)] * 5
    accidents = [
        (
            f"{street}-{n}",
            street,
            *(profile if rng.random() < 0.8 else rng.choice(profiles)),
        )
        for street, profile in enumerate(profiles)
        for n in range(40)
    ]
    reports = [
        (number, accident_type, f"1/1/2020 {hour}:00")
        for number, _, accident_type, hour, _ in accidents
    ]
    data_dir = write_data(
        tmp_path,
        make_records("numero_boletim tipo_acidente data_hora_boletim", *reports),
        make_records(
            "numero_boletim num_logradouro seq_logradouros",
            *((*a[:2], 1) for a in accidents),
        ),
        make_records(
            "numero_boletim cod_especie seq_veic", *((a[0], a[4], 1) for a in accidents)
        ),
    )
    typology_df = streets.street_typology(FeedWarehouse.open(spark, data_dir), kinds=3)
    actual = collect_sorted_rows(typology_df, "num_logradouro", "kind", "kind_traits")
    assert [cluster_id for _, cluster_id, _ in actual] == [1] * 12 + [2] * 8 + [3] * 5
    assert {"hours=night", "tipo_acidente=RUN_OVER"} <= set(actual[12][2].split(", "))


def test_rare_feature_among_many_can_define_cluster(spark, tmp_path):
    common_rows = [
        (street, f"T{type_id}") for street in range(40) for type_id in range(70)
    ]
    accidents = list(
        enumerate(common_rows + [(street, "RARE") for street in range(3)] * 12)
    )
    data_dir = write_data(
        tmp_path,
        make_records(
            "numero_boletim tipo_acidente",
            *((str(n), accident_type) for n, (_, accident_type) in accidents),
        ),
        make_records(
            "numero_boletim num_logradouro seq_logradouros",
            *((str(n), street, 1) for n, (street, _) in accidents),
        ),
    )
    typology_df = streets.street_typology(FeedWarehouse.open(spark, data_dir), kinds=2)
    actual = collect_sorted_rows(
        typology_df.where("kind = 2"), "num_logradouro", "kind_traits"
    )
    assert actual == [(street, "tipo_acidente=RARE") for street in range(3)]


@pytest.mark.parametrize("query", [queries.street_typology, rescue_base_placement])
def test_clustering_is_independent_of_execution_plan(
    spark, strained, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir).collect(), query(strained, awkward_dir).collect()
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.death_risk_model, 1),
        (queries.impute_missing_age, 1),
        (queries.death_odds_regression, 8),
        (queries.district_accident_forecast, 0),
        (queries.street_typology, 1),
        (rescue_base_placement, 0),
    ],
)
def test_models_handle_missing_training_data(spark, tmp_path, query, rows):
    data_dir = write_data(
        tmp_path,
        make_records(
            "numero_boletim data_hora_boletim", ("A", "1/1/2023 0:00"), (None, None)
        ),
        make_records("numero_boletim seq_logradouros num_logradouro", ("A", 1, 1)),
        people=make_records("numero_boletim num_envolvido cod_severidade", ("A", 1, 1)),
    )
    assert len(query(spark, data_dir).collect()) == rows
