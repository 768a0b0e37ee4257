"""Models that learn score weights, impute missing values and predict career outcomes.

Models use a temporal split: they are trained on earlier players and evaluated on later ones.
Nothing from the `test` rows, including their feature ranges, leaks into training. The fitted models
are linear and are applied as SQL expressions so that inference stays in whole-stage codegen.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from careerlake.functions.values import typed_literal, weighted_sum_sql
from careerlake.operators.joins import lookup
from careerlake.operators.matrices import compute_moments
from careerlake.operators.quality import normalize_award_name
from careerlake.operators.scoring import get_complete_profiles
from careerlake.operators.seasons import deduplicate_lines
from careerlake.schemas import PERFORMANCE_METRICS
from careerlake.sources.scratch import materialize

POSITIONS = (
    "Point Guard",
    "Shooting Guard",
    "Small Forward",
    "Power Forward",
    "Center",
)

FIRST_TEST_YEAR = 2010
FIRST_TEST_DEBUT, LAST_TEST_DEBUT = 2000, 2014
EARLY_SEASONS = 3

# Features are clipped to these quantiles of the training data. Targets more than this many
# interquartile ranges outside the quartiles are treated as parse errors and excluded from training.
CLIP_QUANTILES = (0.01, 0.99)
MISCLASSIFICATION_DISTANCE = 3

BOX_PLUS_MINUS_FEATURES = (
    "player_efficiency_rating",
    "win_shares_per_48",
    "true_shooting_pct",
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "win_shares",
    "games_played",
)
# Positions differ in the ratios between these stats; a log transform makes the ratios linear.
POSITION_FEATURES = (
    *(
        f"ln(greatest({m}_per_game, 0) + 0.1D)"
        for m in ("points", "rebounds", "assists")
    ),
    "player_efficiency_rating",
)
EARLY_CAREER_FEATURES = {
    "seasons": "count(DISTINCT season)",
    "minutes": "nvl(sum(mp), 0)",
    "win_shares": "nvl(sum(ws), 0)",
    "efficiency": "try_divide(sum(mp * per), sum(nvl2(per, mp, 0)))",
    "scoring": "try_divide(sum(g * pts_per_g), sum(nvl2(pts_per_g, g, 0)))",
    "age": "min(age)",
}

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def learn_weights(
    silver: DataFrame,
    target: str = "all_star_selections",
    metrics: Sequence[str] = PERFORMANCE_METRICS,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit a non-negative ridge regression of the `target` z-score on the metric z-scores.

    The weights minimize the mean squared error plus `l2_penalty` times their squared norm. The
    loss depends on the data only through the z-scores' second moments, computed in a single pass.
    """
    profiles = get_complete_profiles(silver, [*metrics, target])
    _, second_moments = compute_moments(profiles, "z", len(metrics) + 1)
    hessian = second_moments[:-1, :-1] + l2_penalty * np.eye(len(metrics))
    weights = _solve_non_negative_qp(hessian, second_moments[:-1, -1])
    weight_map = typed_literal(
        dict(zip(metrics, weights.tolist())), "map<string, double>"
    )
    player_count_df = profiles.agg(count("*").alias("players"))
    return player_count_df.select(
        explode(weight_map).alias("metric", "weight"), "players"
    )


def _solve_non_negative_qp(hessian: np.ndarray, linear_term: np.ndarray) -> np.ndarray:
    """Minimize `w @ hessian @ w / 2 - linear_term @ w` over `w >= 0` by coordinate descent."""
    weights = np.zeros(len(linear_term))
    max_delta = np.inf
    while max_delta > 1e-13:
        prev_weights = weights.copy()
        for i, row in enumerate(hessian):
            weights[i] = max(
                0.0, weights[i] + (linear_term[i] - row @ weights) / row[i]
            )
        max_delta = np.abs(weights - prev_weights).max()
    return weights


def _with_scaled_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add the scaled feature array `x`, and return the result with the training row count.

    Each feature is clipped to the `CLIP_QUANTILES` of the training rows, centered on their median
    and divided by the clipped range. Missing values are imputed with the median.
    """
    low, high = CLIP_QUANTILES
    quantile_exprs = (
        f"percentile_approx(double({f}), array({low}, 0.5, {high}))" for f in features
    )
    train_count, *feature_quantiles = (
        df.filter(IS_TRAIN).selectExpr("count(*)", *quantile_exprs).first()
    )

    def build_scaling_sql(
        feature: str, lower: float, median: float, upper: float
    ) -> str:
        clipped = (
            f"greatest({lower}D, least({upper}D, nvl(double({feature}), {median}D)))"
        )
        return f"({clipped} - {median}D) / {upper - lower or 1.0}D"

    scaled_exprs = (
        build_scaling_sql(feature, *(quantiles or [0.0] * 3))
        for feature, quantiles in zip(features, feature_quantiles)
    )
    return df.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS x"), train_count


def _to_training_data(df: DataFrame, label: Column) -> DataFrame:
    """Return the training rows as the `features` and `label` columns that Spark ML expects."""
    return df.filter(IS_TRAIN).select(
        array_to_vector("x").alias("features"), label.alias("label")
    )


def _split_by_start_year_sql(target_col: str) -> str:
    return f"""CASE WHEN {target_col} IS NULL THEN 'fill'
        WHEN start_year < {FIRST_TEST_YEAR} THEN 'train' ELSE 'test' END AS split"""


def impute_box_plus_minus(silver: DataFrame) -> DataFrame:
    """Estimate box plus/minus by linear regression on the stats recorded in every era."""
    players = silver.dropna(
        subset=["start_year", "player_efficiency_rating", "win_shares_per_48"]
    )
    players = players.selectExpr(
        "*", "box_plus_minus AS actual", _split_by_start_year_sql("box_plus_minus")
    )
    features_df, train_count = _with_scaled_features(players, BOX_PLUS_MINUS_FEATURES)
    predicted = "double(NULL)"
    if train_count:
        q1, q3 = players.filter(IS_TRAIN).approxQuantile("actual", [0.25, 0.75], 1e-4)
        actual = col("actual")
        outlier_margin = MISCLASSIFICATION_DISTANCE * (q3 - q1)
        train_df = _to_training_data(
            features_df.filter(
                actual.between(q1 - outlier_margin, q3 + outlier_margin)
            ),
            actual,
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        predicted = weighted_sum_sql("x", model.coefficients.toArray(), model.intercept)
    return features_df.selectExpr(
        "player_id", "split", "actual", f"{predicted} AS predicted"
    )


def _fit_lda_discriminants(
    train_df: DataFrame, num_features: int, labels: Sequence[str]
) -> list[str]:
    """Return SQL over `x` for each label's logit, assuming Gaussians with a shared covariance.

    Fitting takes a single pass: with one-hot labels appended to the features, the moments yield
    the class priors, class means and pooled covariance.
    """
    indicators = ", ".join(f"double(label = '{label}')" for label in labels)
    augmented_df = train_df.selectExpr(f"concat(x, array({indicators})) AS x")
    means, second_moments = compute_moments(
        augmented_df, "x", num_features + len(labels)
    )
    priors = np.maximum(means[num_features:], np.finfo(float).tiny)
    class_means = second_moments[num_features:, :num_features] / priors[:, None]
    covariance = (
        second_moments[:num_features, :num_features]
        - class_means.T * priors @ class_means
        + 1e-6 * np.eye(num_features)
    )
    weights = np.linalg.solve(covariance, class_means.T).T
    intercepts = np.log(priors) - (weights * class_means).sum(axis=1) / 2
    return [weighted_sum_sql("x", *params) for params in zip(weights, intercepts)]


def predict_position(silver: DataFrame) -> DataFrame:
    """Predict one of the five `POSITIONS` for every player by linear discriminant analysis."""
    positions = typed_literal(POSITIONS, "array<string>")
    required_cols = [
        "start_year",
        "points_per_game",
        "rebounds_per_game",
        "assists_per_game",
    ]
    players = (
        silver.dropna(subset=required_cols)
        .withColumn("label", when(col("position").isin(*POSITIONS), col("position")))
        .selectExpr("*", _split_by_start_year_sql("label"))
    )
    features_df, train_count = _with_scaled_features(players, POSITION_FEATURES)
    predicted = lit(None).cast("string")
    if train_count:
        logits = _fit_lda_discriminants(
            features_df.filter(IS_TRAIN), len(POSITION_FEATURES), POSITIONS
        )
        features_df = features_df.selectExpr(
            "*", f"array({', '.join(logits)}) AS logits"
        )
        predicted = positions[
            expr("int(array_position(logits, array_max(logits))) - 1")
        ]
    return features_df.select(
        "player_id", "split", "label", predicted.alias("predicted")
    )


def build_early_career_features(
    season_lines: DataFrame, official_awards: DataFrame
) -> DataFrame:
    """Aggregate each player's first seasons into features, with later All-Star status as `label`."""
    debuts = season_lines.groupBy("player_id").agg(F.min("season").alias("debut"))
    season_lines = deduplicate_lines(
        season_lines, "age", "g", "mp", "pts_per_g", "per", "ws"
    )
    careers = (
        lookup(season_lines, debuts, ["player_id"])
        .filter(f"bigint(season) - debut < {EARLY_SEASONS}")
        .groupBy("player_id", "debut")
        .agg(
            *(
                expr(agg_sql).alias(name)
                for name, agg_sql in EARLY_CAREER_FEATURES.items()
            )
        )
    )
    selections = (
        official_awards.filter(normalize_award_name() == "all_star")
        .groupBy("player_id")
        .agg(F.max("season").alias("last_selected"))
    )
    return careers.join(selections, "player_id", "left").selectExpr(
        *careers.columns,
        f"nvl(bigint(last_selected) - debut >= {EARLY_SEASONS}, false) AS label",
        f"""CASE WHEN debut < {FIRST_TEST_DEBUT} THEN 'train'
            WHEN debut <= {LAST_TEST_DEBUT} THEN 'test' ELSE 'recent' END AS split""",
    )


def all_star_likelihood(
    season_lines: DataFrame, official_awards: DataFrame
) -> DataFrame:
    """Predict a later All-Star selection's `probability` by logistic regression on early seasons."""
    careers = materialize(
        build_early_career_features(season_lines, official_awards), "careers"
    )
    features_df, train_count = _with_scaled_features(
        careers, list(EARLY_CAREER_FEATURES)
    )
    logit = "0D"
    if train_count:
        train_df = _to_training_data(features_df, col("label").cast("int"))
        model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            train_df
        )
        logit = weighted_sum_sql("x", model.coefficients.toArray(), model.intercept)
    probability = f"1 / (1 + exp(-{logit})) AS probability"
    return features_df.selectExpr("player_id", "debut", "split", "label", probability)


def regression_errors(predictions: DataFrame) -> dict:
    """Return the test mean absolute error of the model and of a training-mean baseline."""
    train_mean = predictions.filter(IS_TRAIN).agg(avg("actual")).scalar()
    test_df = predictions.filter(IS_TEST).withColumn("guess", train_mean)
    errors_df = test_df.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(actual - predicted)) AS mean_absolute_error",
        "avg(abs(actual - guess)) AS error_of_guessing_the_mean",
    )
    return errors_df.first().asDict()


def classification_accuracy(predictions: DataFrame) -> dict:
    """Return the fraction of test rows whose label was predicted correctly."""
    test_df = predictions.filter(IS_TEST)
    accuracy_df = test_df.selectExpr(
        "count(*) AS test_rows", "avg(int(predicted = label)) AS accuracy"
    )
    return accuracy_df.first().asDict()


def area_under_curve(predictions: DataFrame) -> dict:
    """Return the exact ROC AUC on the test rows, with ties counting as half."""
    test_df = predictions.filter(IS_TEST)
    test_count, positive_count = test_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    scored_df = test_df.selectExpr("probability", "double(label) AS label")
    auc = evaluator.evaluate(scored_df) if 0 < positive_count < test_count else None
    return {"test_rows": test_count, "area_under_curve": auc}
