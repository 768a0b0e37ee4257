import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from careerlake import catalog
from careerlake.operators import models
from careerlake.plans.common import read_silver
from careerlake.plans.models import jobs
from careerlake.plans.rankings.jobs import weighted_score
from careerlake.plans.similarity.jobs import stat_embeddings
from careerlake.schemas import PERFORMANCE_METRICS
from careerlake.sources.inputs import read_tables
from careerlake.sources.store import Store
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    collect_dicts,
    run_duckdb,
    record,
    collect_tuples,
    write_inputs,
)


def get_zscore_profiles(dataset, metrics):
    zscores = run_duckdb(dataset, catalog.render_sql("era_zscores")).to_pandas()
    return zscores.pivot(index="player_id", columns="metric", values="z")[
        list(metrics)
    ].dropna()


def get_split_values(rows: list[dict], split: str, column: str) -> np.ndarray:
    return np.array([row[column] for row in rows if row["split"] == split])


def test_learned_weights_solve_non_negative_ridge_regression(spark, dataset):
    profiles = get_zscore_profiles(
        dataset, [*PERFORMANCE_METRICS, "all_star_selections"]
    ).to_numpy()
    features = profiles[:, :-1]
    target = profiles[:, -1]
    weight_rows = collect_tuples(jobs.learn_score_weights(spark, dataset))
    assert [(row[0], row[2]) for row in weight_rows] == [
        (m, len(profiles)) for m in PERFORMANCE_METRICS
    ]
    weights = np.array([row[1] for row in weight_rows])
    gradient = features.T @ (features @ weights - target) / len(profiles) + weights
    assert (weights >= 0).all() and weights.any()
    assert np.abs(gradient[weights > 0]).max() < 1e-9 and (gradient > -1e-9).all()


def test_weighted_score_accepts_learned_weights(spark, tiny, tmp_path):
    jobs.learn_score_weights(spark, tiny, str(tmp_path))
    (weights_path,) = (
        Store(spark, str(tmp_path)).table("gold/weight_sets").versions.current()
    )
    inputs = {
        "bronze_players": f"{tiny}/bronze_players.parquet",
        "weight_sets": weights_path,
    }
    scores_df = weighted_score(spark, inputs, scenario="learned")
    assert tuple(
        scores_df.agg(F.min("score"), F.max("score")).first()
    ) == pytest.approx((0, 100))


def test_stat_embeddings_match_pca_projection(spark, dataset):
    profiles = get_zscore_profiles(dataset, PERFORMANCE_METRICS)
    centered = (profiles - profiles.mean()).to_numpy()
    components = np.linalg.svd(centered, full_matrices=False)[2][:4]
    components *= np.sign(components[range(4), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    expected = [
        (player_id, *row)
        for player_id, row in zip(profiles.index, (centered @ components.T).tolist())
    ]
    assert_same_rows(stat_embeddings(spark, dataset), expected, tolerance=1e-8)


def compute_expected_splits(
    dataset, label_expr: str, required_features_expr: str
) -> list[tuple]:
    sql = f"""
        SELECT player_id,
               CASE WHEN known IS NULL THEN 'fill'
                    WHEN start_year < 2010 THEN 'train' ELSE 'test' END,
               known
        FROM (SELECT *, {label_expr} AS known FROM ({catalog.render_sql("silver_players")}))
        WHERE start_year + {required_features_expr} IS NOT NULL"""
    return collect_tuples(run_duckdb(dataset, sql))


def test_imputation_mae_is_at_most_half_of_mean_baseline(spark, sample, tmp_path):
    result_df = jobs.impute_box_plus_minus(spark, sample, str(tmp_path))
    required_features_expr = "player_efficiency_rating + win_shares_per_48"
    assert_same_rows(
        result_df.drop("predicted"),
        compute_expected_splits(sample, "box_plus_minus", required_features_expr),
    )
    rows = collect_dicts(result_df)
    assert np.isfinite([row["predicted"] for row in rows]).all()
    actual = get_split_values(rows, "test", "actual")
    mae = np.abs(actual - get_split_values(rows, "test", "predicted")).mean()
    assert (
        mae
        <= np.abs(actual - get_split_values(rows, "train", "actual").mean()).mean() / 2
    )
    report = Store(spark, str(tmp_path)).read_report("impute_box_plus_minus")
    assert report["mean_absolute_error"] == pytest.approx(mae)


def test_position_model_meets_accuracy_threshold_on_test_split(spark, sample, tmp_path):
    result_df = jobs.predict_position(spark, sample, str(tmp_path))
    label_expr = f"if(position IN {models.POSITIONS}, position, NULL)"
    required_features_expr = "points_per_game + rebounds_per_game + assists_per_game"
    assert_same_rows(
        result_df.drop("predicted"),
        compute_expected_splits(sample, label_expr, required_features_expr),
    )
    rows = collect_dicts(result_df)
    assert {row["predicted"] for row in rows} == set(models.POSITIONS)
    accuracy = np.mean(
        get_split_values(rows, "test", "label")
        == get_split_values(rows, "test", "predicted")
    )
    assert accuracy >= 0.4
    report = Store(spark, str(tmp_path)).read_report("predict_position")
    assert report["accuracy"] == pytest.approx(accuracy)


def test_all_star_model_meets_auc_threshold_on_test_split(spark, sample, tmp_path):
    result_df = jobs.all_star_likelihood(spark, sample, str(tmp_path))
    sql = """
        SELECT player_id, debut,
               CASE WHEN debut < 2000 THEN 'train' WHEN debut < 2015 THEN 'test' ELSE 'recent' END,
               count(*) FILTER (lower(trim(award)) = 'all_star' AND season >= debut + 3) > 0
        FROM (SELECT player_id, min(season) AS debut FROM season_lines GROUP BY ALL)
        LEFT JOIN official_awards USING (player_id) GROUP BY ALL"""
    assert_same_rows(result_df.drop("probability"), run_duckdb(sample, sql))
    rows = collect_dicts(result_df)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    labels, probabilities = (
        get_split_values(rows, "test", column) for column in ("label", "probability")
    )
    auc = brute_force.area_under_curve(labels, probabilities)
    assert auc >= 0.85
    report = Store(spark, str(tmp_path)).read_report("all_star_likelihood")
    assert report["area_under_curve"] == pytest.approx(auc)


@pytest.mark.parametrize(
    ("model", "answer", "other"),
    [
        (models.impute_box_plus_minus, "box_plus_minus", "99D"),
        (models.predict_position, "position", "'Center'"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tiny, model, answer, other):
    silver_df = read_silver(spark, tiny)
    modified_df = silver_df.withColumn(
        answer, expr(f"IF(start_year >= 2010, {other}, {answer})")
    )
    assert_same_rows(
        *(model(df).select("player_id", "predicted") for df in (silver_df, modified_df))
    )


def test_seasons_after_third_do_not_leak_into_probabilities(spark, tiny):
    season_lines_df, awards_df = read_tables(
        spark, tiny, "season_lines", "official_awards"
    )
    is_after_third_season = "season >= min(season) OVER (PARTITION BY player_id) + 3"
    modified_df = season_lines_df.withColumn(
        "ws", expr(f"IF({is_after_third_season}, 50D, ws)")
    )
    assert_same_rows(
        *(
            models.all_star_likelihood(df, awards_df)
            for df in (season_lines_df, modified_df)
        )
    )


@pytest.mark.parametrize("early_players", [0, 1, 3])
def test_models_handle_small_or_empty_training_sets(spark, tmp_path, early_players):
    metrics = dict.fromkeys(PERFORMANCE_METRICS[1:], 2.0) | {"true_shooting_pct": NAN}
    debut_years = [1990] * early_players + [2012]
    inputs = write_inputs(
        tmp_path,
        bronze_players=[
            record(
                f"p{i}",
                years_active=f"{year}-Present",
                position="Small Forward",
                **metrics,
            )
            for i, year in enumerate(debut_years)
        ],
        season_lines=[(f"p{i}", year, 1) for i, year in enumerate(debut_years)],
    )
    imputed_values = {
        row["predicted"]
        for row in collect_dicts(jobs.impute_box_plus_minus(spark, inputs))
    }
    assert imputed_values == ({2.0} if early_players else {None})
    positions = {
        row["predicted"] for row in collect_dicts(jobs.predict_position(spark, inputs))
    }
    assert positions == ({"Small Forward"} if early_players else {None})
    probabilities = [
        row["probability"]
        for row in collect_dicts(jobs.all_star_likelihood(spark, inputs))
    ]
    assert len(probabilities) == len(debut_years) and all(
        0 <= p <= 1 for p in probabilities
    )
