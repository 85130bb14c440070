"""Person-level models: fatality risk and imputation of missing ages.

All features are discrete, so rows with identical features are aggregated first. The estimators
then train on weighted groups, whose count barely grows with the data, and produce the same fit.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
    year,
)

from crashlens.functions.constants import constant_map
from crashlens.functions.records import (
    KNOWN_AGES,
    has_age_in_range,
    has_known_outcome,
    is_death,
    is_yes,
    road_user,
)
from crashlens.functions.times import is_night
from crashlens.model import PEOPLE, REPORT_TIME, ROAD_CONDITIONS, SEVERITY
from crashlens.operators.frames import require
from crashlens.runtime import materialize
from crashlens.views import join_people_to_reports
from crashlens.warehouse import Warehouse

HOLDOUT_START_YEAR = 2022
PLAUSIBLE_SPEED_LIMITS = (10, 120)

# The largest vocabulary that Spark accepts, so that every value gets a coefficient.
_MAX_CATEGORIES = 2**31 - 1

# Ridge penalties: a coefficient supported by only this many deaths or known ages shrinks by half.
_PRIOR_DEATHS = 5
_PRIOR_AGES = 20
_RIDGE_PARAMS = {"weightCol": "weight", "standardization": False}


def _aggregate_by_features(
    df: DataFrame, features: Collection[str], label_col: str
) -> tuple[DataFrame, int, float]:
    """Return ``weight`` and mean ``label`` per feature group, the row count and the global mean."""
    aggregated = df.groupBy(*features).agg(
        expr("count(*) AS weight"), expr(f"avg(DOUBLE({label_col})) AS label")
    )
    groups = materialize(aggregated)
    row_count, mean = groups.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).first()
    return groups, row_count or 0, mean or 0.0


def _fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    features: Collection[str],
    score_df: DataFrame,
) -> DataFrame:
    """Fit on one-hot encoded features and score ``score_df``. Unseen values have no effect."""
    tokens = array(
        *(expr(f"concat_ws('=', '{name}', STRING({name}))") for name in features)
    )
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_CATEGORIES
    )
    model = Pipeline(stages=[vectorizer, estimator]).fit(
        train_df.withColumn("tokens", tokens)
    )
    return model.transform(score_df.withColumn("tokens", tokens))


def _person_features() -> dict[str, Column]:
    """Return the person-level feature columns, excluding age and outcome."""
    return {
        "role": road_user(),
        "belt_by_role": concat_ws("/", road_user(), "cinto_seguranca"),
        "drunk": is_yes("embriaguez"),
        "sex": col("sexo"),
        "licence": col("categoria_habilitacao"),
        "accident_type": col("tipo_acidente"),
        "speed_limit": col("velocidade_permitida"),
        "night": is_night(REPORT_TIME),
    }


def death_risk(
    warehouse: Warehouse, first_scored_year: int = HOLDOUT_START_YEAR
) -> DataFrame:
    """Train a fatality model on the years before ``first_scored_year`` and score the rest.

    The logistic regression excludes anything recorded after the outcome is known, to avoid target
    leakage. Returns each scored person's predicted ``probability`` and actual ``died`` label.
    """
    features = {
        **_person_features(),
        "age_band": when(has_age_in_range(), expr("idade DIV 10")),
    }
    people = join_people_to_reports(
        warehouse, PEOPLE.attributes, [REPORT_TIME, *ROAD_CONDITIONS]
    )
    people = materialize(
        require(people.filter(has_known_outcome()), REPORT_TIME).select(
            *PEOPLE.key,
            is_death().alias("died"),
            (year(REPORT_TIME) >= first_scored_year).alias("scored"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    groups, row_count, death_rate = _aggregate_by_features(
        people.filter("NOT scored"), features, "died"
    )
    score_df = people.filter("scored")
    probability = lit(death_rate)
    if 0 < death_rate < 1:
        stack_expr = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        regression = LogisticRegression(
            regParam=_PRIOR_DEATHS / row_count, **_RIDGE_PARAMS
        )
        score_df = _fit_and_predict(
            regression, groups.selectExpr(*features, stack_expr), features, score_df
        )
        probability = vector_to_array(col("probability"))[1]
    return score_df.select(*PEOPLE.key, "died", probability.alias("probability"))


def estimate_ages(
    warehouse: Warehouse, first_checked_year: int = HOLDOUT_START_YEAR
) -> DataFrame:
    """Impute missing ages as ``estimated_age``, using a ridge regression trained on earlier years.

    People with a known age from ``first_checked_year`` onward are also scored, so the estimates
    can be validated against ``known_age``.
    """
    features = {
        **_person_features(),
        "outcome_by_role": concat_ws("/", road_user(), SEVERITY),
    }
    people = join_people_to_reports(
        warehouse, PEOPLE.attributes, [REPORT_TIME, *ROAD_CONDITIONS]
    )
    people = materialize(
        people.select(
            *PEOPLE.key,
            when(has_age_in_range(), col("idade")).alias("known_age"),
            (year(REPORT_TIME) >= first_checked_year).alias("checked"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    train_df = people.filter("known_age IS NOT NULL AND NOT checked")
    groups, row_count, mean_age = _aggregate_by_features(
        train_df, features, "known_age"
    )
    min_age, max_age = KNOWN_AGES
    score_df = people.filter("known_age IS NULL OR checked")
    estimate = lit((min_age + max_age) / 2)
    if row_count:
        # Spark divides the linear regression penalty by the standard deviation of the labels.
        sum_of_squares = f"sum(weight * pow(label - {mean_age}D, 2))"
        (stddev,) = groups.selectExpr(f"sqrt({sum_of_squares} / {row_count})").first()
        regression = LinearRegression(
            regParam=_PRIOR_AGES * stddev / row_count, **_RIDGE_PARAMS
        )
        score_df = _fit_and_predict(regression, groups, features, score_df)
        estimate = least(greatest("prediction", lit(min_age)), lit(max_age))
    return score_df.select(*PEOPLE.key, "known_age", estimate.alias("estimated_age"))


def death_odds(warehouse: Warehouse) -> DataFrame:
    """Estimate the ``odds_ratio`` of death for each ``term``, controlling for the other terms.

    Uses an unpenalised logistic regression. The ratios are null unless both outcomes are present.
    """
    terms = {
        "age_decades": col("idade") / 10,
        "speed_tens": col("velocidade_permitida") / 10,
        "night": is_night(REPORT_TIME),
        "pedestrian": is_yes("pedestre"),
        "belted": is_yes("cinto_seguranca"),
        "drunk": is_yes("embriaguez"),
        "male": expr("sexo <=> 'M'"),
    }
    people = join_people_to_reports(
        warehouse,
        ["sexo", "cinto_seguranca", "embriaguez", "idade", "pedestre", SEVERITY],
        [REPORT_TIME, "velocidade_permitida"],
    )
    has_valid_speed = col("velocidade_permitida").between(*PLAUSIBLE_SPEED_LIMITS)
    valid_df = require(
        people.filter(has_known_outcome() & has_age_in_range() & has_valid_speed),
        REPORT_TIME,
    )
    valid_df = valid_df.select(
        is_death().alias("died"), *(term.alias(name) for name, term in terms.items())
    )
    groups, _, death_rate = _aggregate_by_features(valid_df, terms, "died")
    coefficients = [None] * (len(terms) + 1)
    if 0 < death_rate < 1:
        vectors = VectorAssembler(
            inputCols=list(terms), outputCol="features"
        ).transform(groups)
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", tol=1e-8
        )
        model = regression.fit(vectors)
        coefficients = [model.intercept, *model.coefficients.tolist()]
    coefficient_map = constant_map(
        dict(zip(["intercept", *terms], coefficients)), "DOUBLE"
    )
    return (
        groups.selectExpr("coalesce(sum(weight), 0) AS people")
        .select(explode(coefficient_map).alias("term", "coefficient"), "people")
        .selectExpr("term", "exp(coefficient) AS odds_ratio", "people")
    )
