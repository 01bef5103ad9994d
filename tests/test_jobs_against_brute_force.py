"""Check jobs that cannot be expressed in SQL against brute-force Python reference implementations."""

import itertools
import math
import re
import statistics
import zoneinfo
from collections import Counter, defaultdict
from datetime import datetime, time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from podiumfit.plans import (
    diagnostics,
    evaluation,
    experiments,
    features,
    fitting,
    profiling,
    selection,
    streams,
    timing,
    tuning,
)
from podiumfit.plans.cleaning_sql import CLEANED_RESULTS_SQL
from podiumfit.plans.features_sql import RACE_FEATURES_SQL
from podiumfit.plans.ingestion_sql import ACCEPTED_LINES_SQL, MERGED_RESULTS_SQL
from podiumfit.plans.timing_sql import RACE_DAY_AGES_SQL
from podiumfit.sources.datasets import Dataset
from podiumfit.tracking.store import RUNS, RunStore
from tests.support.brute_force import (
    FEATURES,
    FULL_GRID,
    LABEL,
    ALPHA_VALUES,
    coordinate_descent,
    uniform_hashes,
    eligible,
    fit,
    holdout_search,
    parse_valid_results,
    split,
    to_date,
    to_integer,
    to_millis,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows, run_sql, write_tables

LASSO = (1.0, True, 1.0)
EVEN_MIX = (1.0, True, 0.5)
RIDGE = (1.0, True, 0.0)
ALPHA_SWEEP = [(1.0, True, alpha) for alpha in [*ALPHA_VALUES[1:], 0.0]]


@pytest.fixture
def rows(data_dir):
    return eligible(data_dir)


@pytest.fixture
def train(rows):
    return split(rows)[0]


@pytest.fixture
def test(rows):
    return split(rows)[1]


def assert_close(df, expected):
    """Compare rows with a tolerance: IDs in the billions are used as features, causing floating-point cancellation."""
    assert_rows(df, expected, tolerance=1e-6)


def columns_to_rows(*columns):
    return zip(*(np.asarray(values).tolist() for values in columns))


def rank_within_race(rows, order_col):
    return (
        rows.sort_values([order_col, "result_id"]).groupby("race_id").cumcount() + 1
    ).loc[rows.index]


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (fitting.lasso_coefficient_report, LASSO),
        (fitting.fit_elastic_net, EVEN_MIX),
        (fitting.fit_ridge, RIDGE),
        (fitting.fit_no_intercept, (1.0, False, 0.5)),
    ],
)
def test_coefficient_reports(spark, data_dir, train, job, settings):
    assert_close(job(spark, data_dir), fit(train, *settings).table())


def test_fit_summary_counts_excluded_rows(spark, data_dir, rows, train, test, tmp_path):
    fitting.lasso_coefficient_report(spark, data_dir, output=str(tmp_path))
    n_excluded = len(run_sql(data_dir, CLEANED_RESULTS_SQL)) - len(rows)
    expected = (len(train), len(test), n_excluded, fit(train, *LASSO).rmse(test))
    assert_close(Dataset(spark, str(tmp_path)).read(fitting.FIT_SUMMARY), [expected])


def test_least_squares_standard_errors(spark, data_dir, train):
    model = fit(train)
    x = train[FEATURES].to_numpy(float)
    centered_pinv = np.linalg.pinv(x - x.mean(axis=0))
    design_pinv = np.vstack(
        [1 / len(x) - x.mean(axis=0) @ centered_pinv, centered_pinv]
    )
    std_errors = np.sqrt(
        (design_pinv**2).sum(axis=1) * (model.errors(train) ** 2).sum() / (len(x) - 7)
    ).tolist()
    expected = [
        (*row, std_error, row[2] / std_error)
        for row, std_error in zip(model.table(), std_errors)
    ]
    assert_close(fitting.fit_ols(spark, data_dir), expected)


def test_standardized_lasso(spark, data_dir, train):
    model = fit(train, 0.3, True, 1.0, standardize=True)
    scaled = [None, *(train[FEATURES].std(ddof=0) * model.weights).tolist()]
    assert_close(
        fitting.fit_standardized(spark, data_dir),
        [(*row, s) for row, s in zip(model.table(), scaled)],
    )


def test_max_iter_limits_iterations(spark, data_dir, train):
    capped_df, converged_df = (
        fitting.fit_iteration_capped(spark, data_dir, max_iter=n) for n in (1, 1000)
    )
    assert_close(
        capped_df.select("position", "feature", "optimal_coefficient"),
        fit(train, *LASSO).table(),
    )
    assert {(row.n_iterations, row.converged) for row in capped_df.collect()} == {
        (1, False)
    }
    assert all(
        row.converged and row.n_iterations < 1000 for row in converged_df.collect()
    )


def test_default_max_iter_matches_mllib_on_sample_data(spark, sample_dir):
    train_df = spark.createDataFrame(
        split(eligible(sample_dir))[0][[*FEATURES, LABEL]].astype(float)
    )
    estimator = LinearRegression(
        labelCol=LABEL, maxIter=10, regParam=1, elasticNetParam=1, standardization=False
    )
    model = estimator.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_df)
    )
    n_iterations = model.summary.totalIterations
    expected = [
        (*pair, n_iterations)
        for pair in enumerate([model.intercept, *model.coefficients.toArray().tolist()])
    ]
    report = fitting.fit_iteration_capped(spark, sample_dir)
    assert_rows(
        report.select("position", "coefficient", "n_iterations"),
        expected,
        tolerance=1e-6,
    )
    assert n_iterations <= fitting.fit_iteration_capped.__kwdefaults__["max_iter"] == 10


def test_influence_matches_hat_matrix(spark, data_dir, train):
    x = train[FEATURES].to_numpy(float)
    leverage = (
        np.linalg.qr(np.column_stack([np.ones(len(x)), x - x.mean(axis=0)])).Q ** 2
    ).sum(axis=1)
    residuals = fit(train).errors(train)
    cooks_distance = (
        residuals**2
        * leverage
        / (7 * (residuals @ residuals) / (len(x) - 7) * (1 - leverage) ** 2)
    )
    expected = columns_to_rows(
        train.result_id,
        residuals,
        leverage,
        cooks_distance,
        cooks_distance > 4 / len(x),
    )
    assert_close(diagnostics.influential_results(spark, data_dir), expected)


def test_forecast_uses_only_the_year_before_each_race(spark, data_dir, tmp_path):
    races = {
        race["race_id"]: race
        for race in read_rows(data_dir, "races")
        if to_date(race["race_date"])
    }
    history = pd.DataFrame(
        row
        | {
            LABEL: to_integer(row[LABEL]),
            "grid": to_integer(row["grid"]) or 0,
            "season": race["season"],
        }
        | {"day": to_date(race["race_date"]).toordinal()}
        for row in read_rows(data_dir, "race_results")
        if (race := races.get(row["race_id"])) and to_integer(row[LABEL]) is not None
    )
    entries = history[history.grid.between(1, 99)].copy()
    for key in ("driver_id", "constructor_id"):
        history_by_entity = dict(list(history.groupby(key)))
        starts = (
            (history_by_entity[entity], day)
            for entity, day in zip(entries[key], entries.day)
        )
        entries[f"{key}_form"] = [
            past[LABEL][past.day.between(day - 365, day - 1)].mean()
            for past, day in starts
        ]
    form_cols = ["driver_id_form", "constructor_id_form"]
    imputed = entries.fillna(dict.fromkeys(form_cols, entries.grid))
    is_test = entries.season == entries.season.max()
    model = fit(imputed[~is_test], *RIDGE, features=["grid", *form_cols])
    nullable_forms = [
        entries[name].astype(object).where(entries[name].notna(), None)
        for name in form_cols
    ]
    base_columns = [
        entries.result_id,
        entries.season,
        entries.grid,
        *nullable_forms,
        is_test,
        entries[LABEL],
    ]
    expected = columns_to_rows(*base_columns, model.predict(imputed))
    assert_close(
        experiments.pre_race_forecast(spark, data_dir, output=str(tmp_path)), expected
    )
    metrics_df = (
        RunStore(spark, str(tmp_path))
        .table("run_metrics")
        .select("metric_key", "metric_value")
    )
    assert_close(metrics_df, [("rmse", model.rmse(imputed[is_test]))])


def test_season_jobs_scale_to_many_seasons(spark, tmp_path):
    n_seasons, rng = 10_050, np.random.default_rng(0)
    rows = pd.DataFrame(
        rng.integers(1, 60, (2 * n_seasons, 7)), columns=[LABEL, *FEATURES]
    )
    rows = rows.assign(
        result_id=rows.index,
        race_id=rows.index // 2,
        position_order=rows[LABEL] + rows.laps,
    )
    results = rows.astype(dict.fromkeys([LABEL, *FEATURES[:4]], str)).assign(
        fastest_lap_time="1:27.452"
    )
    races = [
        {"race_id": race_id, "season": race_id - 50} for race_id in range(n_seasons)
    ]
    input_dir = write_tables(
        tmp_path, race_results=results.to_dict("records"), races=races
    )
    assert (
        diagnostics.feature_drift_by_season(spark, input_dir).count() == 7 * n_seasons
    )
    backtest = {
        row.season + 50: row[1:]
        for row in evaluation.walk_forward_backtest(spark, input_dir).collect()
    }
    assert len(backtest) == n_seasons - 1
    for race_id in (20, 5000, n_seasons - 1):
        model = fit(rows[rows.race_id < race_id], *EVEN_MIX)
        test = rows[rows.race_id == race_id]
        assert backtest[race_id] == pytest.approx(
            (2 * race_id, 2, *model.metrics(test, "rmse", "mae", "mean_error"))
        )


def test_age_and_timing_model(spark, data_dir):
    ages = {
        row["result_id"]: row["age_days"]
        for row in run_sql(data_dir, RACE_DAY_AGES_SQL)
    }
    rows = pd.DataFrame(
        {name: to_integer(row[name]) for name in ("result_id", LABEL, *FEATURES[:3])}
        | {
            "lap_seconds": to_millis(row["fastest_lap_time"]),
            "age": ages[row["result_id"]],
        }
        for row in read_rows(data_dir, "race_results")
    ).dropna()
    rows = rows.assign(lap_seconds=rows.lap_seconds / 1000, age=rows.age / 365.25)
    model = fit(
        split(rows)[0], 1.0, True, 0.1, features=[*FEATURES[:3], "lap_seconds", "age"]
    )
    assert_close(fitting.fit_age_timing_model(spark, data_dir), model.table())


def test_pace_and_pit_model(spark, data_dir):
    laps = {
        row["result_id"]: to_integer(row["laps"])
        for row in read_rows(data_dir, "race_results")
    }
    rows = pd.DataFrame(run_sql(data_dir, RACE_FEATURES_SQL))
    feature_cols = ["grid", "laps", "pace", "n_stops"]
    rows = rows.assign(
        laps=rows.result_id.map(laps), pace=rows.median_lap_millis / 1000
    )
    train, test = split(rows.dropna(subset=[LABEL, *feature_cols]))
    models = {
        "base": fit(train, *RIDGE, features=feature_cols[:2]),
        "joined": fit(train, *RIDGE, features=feature_cols),
    }
    expected = [
        (name, len(train), len(test), model.rmse(train), model.rmse(test))
        for name, model in models.items()
    ]
    assert_close(fitting.fit_pace_pit_model(spark, data_dir), expected)


def test_one_model_per_constructor(spark, data_dir, rows):
    expected = []
    for team, team_rows in rows.groupby("constructor_id"):
        train, test = split(team_rows)
        if len(train) >= 30:
            model = fit(train, *EVEN_MIX)
            expected.append(
                (
                    team,
                    len(train),
                    len(test),
                    model.intercept,
                    *model.weights.tolist(),
                    model.rmse(test),
                )
            )
    assert_close(fitting.per_constructor_models(spark, data_dir), expected)


def test_wide_categorical_model(spark, data_dir, train, test, tmp_path):
    levels = [
        (name, value)
        for name in ("status_id", "driver_id", "constructor_id")
        for value in train[name].unique()
    ]

    def encode_features(rows):
        return np.column_stack(
            [rows[FEATURES[:3]], *(rows[name] == value for name, value in levels)]
        ).astype(float)

    x = encode_features(train)
    y = train[LABEL].to_numpy(float)
    weights = coordinate_descent(
        x - x.mean(axis=0),
        y - y.mean(),
        0.005 * x.std(axis=0),
        0.005 * x.var(axis=0) / y.std(),
    )
    expected = []
    for subset, rows in {"train": train, "test": test}.items():
        errors = (
            rows[LABEL].to_numpy(float)
            - y.mean()
            - (encode_features(rows) - x.mean(axis=0)) @ weights
        )
        expected.append(
            (
                subset,
                len(rows),
                len(weights),
                math.sqrt(np.mean(errors**2)),
                np.abs(errors).mean(),
            )
        )
    assert_close(
        fitting.fit_wide_categorical(spark, data_dir, output=str(tmp_path)), expected
    )

    names = [(name, None) for name in FEATURES[:3]] + [
        (name, str(value)) for name, value in levels
    ]
    nonzero_weights = [
        (*name, weight) for name, weight in zip(names, weights.tolist()) if weight != 0
    ]
    assert_rows(Dataset(spark, str(tmp_path)).read(), nonzero_weights, tolerance=1e-3)


def test_driver_and_constructor_ratings(spark, data_dir):
    results = [
        row
        for row in read_rows(data_dir, "race_results")
        if to_integer(row[LABEL]) is not None
    ]
    y = np.array([to_integer(row[LABEL]) for row in results], float)
    entity_pairs = [
        (("driver", row["driver_id"]), ("constructor", row["constructor_id"]))
        for row in results
    ]
    counts = Counter(itertools.chain(*entity_pairs))
    index = {entity: position for position, entity in enumerate(counts)}
    gram = 5 * np.eye(len(index))
    target = np.zeros(len(index))
    for pair, deviation in zip(entity_pairs, y - y.mean()):
        positions = [index[entity] for entity in pair]
        gram[np.ix_(positions, positions)] += 1
        target[positions] += deviation
    ratings = (y.mean() + np.linalg.solve(gram, target)).tolist()
    expected = [
        (*entity, count, rating)
        for (entity, count), rating in zip(counts.items(), ratings)
    ]
    assert_close(fitting.driver_constructor_ratings(spark, data_dir), expected)


def test_held_out_predictions(spark, data_dir, train, test):
    model = fit(train, *LASSO)
    expected = columns_to_rows(
        test.result_id, test[LABEL], model.predict(test), [model.rmse(test)] * len(test)
    )
    assert_close(evaluation.lasso_test_predictions(spark, data_dir), expected)


def test_metrics_per_subset(spark, data_dir, train, test):
    model = fit(train, *LASSO)
    subsets = {"train": train, "test": test}
    expected = [
        (name, len(rows), *model.metrics(rows, "rmse", "mse", "mae", "r2"))
        for name, rows in subsets.items()
    ]
    assert_close(evaluation.regression_metrics(spark, data_dir), expected)


def test_errors_per_driver(spark, data_dir, rows, train):
    model = fit(train, *RIDGE)
    driver_refs = {
        row["driver_id"]: row["driver_ref"] for row in read_rows(data_dir, "drivers")
    }
    expected = [
        (
            driver,
            driver_refs.get(driver),
            len(group),
            len(split(group)[1]),
            group[LABEL].mean(),
            model.predict(group).mean(),
        )
        + tuple(model.metrics(group, "mae", "rmse"))
        for driver, group in rows.groupby("driver_id")
    ]
    assert_close(evaluation.errors_by_driver(spark, data_dir), expected)


def test_race_rankings(spark, data_dir, rows, train):
    scored = rows.assign(
        prediction=fit(train, *RIDGE).predict(rows),
        is_test=uniform_hashes(rows.result_id, "split") >= 0.9,
    )
    columns = (
        scored[name]
        for name in ("result_id", "race_id", "driver_id", "is_test", "prediction")
    )
    expected = columns_to_rows(
        *columns,
        rank_within_race(scored, "prediction"),
        rank_within_race(scored, LABEL),
    )
    assert_close(evaluation.predicted_race_ranking(spark, data_dir), expected)


def test_ranking_quality(spark, data_dir, rows):
    train, test = split(rows, key="race_id")
    seasons = {row["race_id"]: row["season"] for row in read_rows(data_dir, "races")}
    outcomes = defaultdict(list)
    for race_id, race_rows in test.assign(
        prediction=fit(train, *RIDGE).predict(test)
    ).groupby("race_id"):
        predicted = rank_within_race(race_rows, "prediction")
        actual = rank_within_race(race_rows, LABEL)
        if len(race_rows) >= 2:
            outcomes[seasons.get(race_id)].append(
                (predicted.idxmin() == actual.idxmin(), abs(predicted - actual).mean())
            )
    expected = [
        (
            season,
            len(races),
            sum(bool(hit) for hit, _ in races),
            statistics.fmean(rank_mae for _, rank_mae in races),
        )
        for season, races in outcomes.items()
    ]
    assert_close(evaluation.ranking_quality_by_season(spark, data_dir), expected)


def test_walk_forward(spark, data_dir, rows):
    with_season = rows.merge(
        pd.DataFrame(read_rows(data_dir, "races"))[["race_id", "season"]]
    )
    expected = []
    for season in sorted(set(with_season.season))[1:]:
        train = with_season[with_season.season < season]
        test = with_season[with_season.season == season]
        expected.append(
            (
                season,
                len(train),
                len(test),
                *fit(train, *EVEN_MIX).metrics(test, "rmse", "mae", "mean_error"),
            )
        )
    assert_close(evaluation.walk_forward_backtest(spark, data_dir), expected)


def test_learning_curve(spark, data_dir, train, test):
    expected = []
    for step in range(1, 11):
        train_subset = train[uniform_hashes(train.result_id, "split") < 0.09 * step]
        model = fit(train_subset, *EVEN_MIX)
        expected.append(
            (step, len(train_subset), model.rmse(train_subset), model.rmse(test))
        )
    assert_close(evaluation.learning_curve(spark, data_dir), expected)


def test_sweep_error_gaps(spark, data_dir, train, test):
    squared_errors = [fit(train, *params).errors(test) ** 2 for params in ALPHA_SWEEP]
    expected = []
    for run_no, ((reg, _, alpha), losses) in enumerate(
        zip(ALPHA_SWEEP, squared_errors), start=1
    ):
        gaps = pd.Series(losses - min(squared_errors, key=np.mean))
        expected.append(
            (
                run_no,
                reg,
                alpha,
                losses.mean() ** 0.5,
                gaps.mean(),
                gaps.sem(),
                gaps.mean() > 2 * gaps.sem(),
            )
        )
    assert_close(diagnostics.sweep_error_gaps(spark, data_dir), expected)


def test_prediction_intervals(spark, data_dir, train, test):
    fit_rows, validation = split(train, "validation")
    model = fit(fit_rows, *RIDGE)
    radius = sorted(np.abs(model.errors(validation)))[
        math.ceil((len(validation) + 1) * 9 / 10) - 1
    ]
    predictions = model.predict(test)
    covered = np.abs(model.errors(test)) <= radius
    expected = columns_to_rows(
        test.result_id,
        test[LABEL],
        predictions,
        predictions - radius,
        predictions + radius,
        covered,
    )
    assert_close(diagnostics.prediction_intervals(spark, data_dir), expected)
    assert covered.mean() == pytest.approx(0.9, abs=0.1)


def test_calibration(spark, data_dir, train, test):
    model = fit(train, *RIDGE)
    expected = [
        (
            position,
            len(group),
            model.predict(group).mean(),
            group[LABEL].mean(),
            model.rmse(group),
        )
        for position, group in test.groupby(np.floor(model.predict(test)).astype(int))
    ]
    assert_close(diagnostics.calibration_by_position(spark, data_dir), expected)


def test_feature_redundancy(spark, data_dir, train):
    vif = np.diag(np.linalg.inv(train[FEATURES].corr()))
    assert_close(
        diagnostics.feature_redundancy(spark, data_dir),
        columns_to_rows(FEATURES, 1 - 1 / vif, vif),
    )


def test_single_feature_fits(spark, data_dir, train, test):
    models = {name: fit(train, features=[name]) for name in FEATURES}
    expected = [
        (name, m.weights[0], m.intercept, m.rmse(train), m.rmse(test))
        for name, m in models.items()
    ]
    assert_close(selection.single_feature_fits(spark, data_dir), expected)


def test_sparsity(spark, data_dir, train):
    expected = []
    for param_id, (reg, alpha) in enumerate(
        itertools.product([0.01, 0.1, 1.0, 10.0], [0.0, 0.3, 0.6, 0.9, 1.0])
    ):
        selected = [
            name
            for name, weight in zip(FEATURES, fit(train, reg, True, alpha).weights)
            if weight
        ]
        expected.append((param_id, reg, alpha, len(FEATURES) - len(selected), selected))
    assert_close(selection.feature_sparsity(spark, data_dir), expected)


def test_lasso_path(spark, data_dir, train):
    lambda_max = train[FEATURES].corrwith(train[LABEL]).abs().max() * train[LABEL].std(
        ddof=0
    )
    expected = [
        (step, lambda_max * 0.8**step, *row)
        for step in range(1, 31)
        for row in fit(
            train, lambda_max * 0.8**step, True, 1.0, standardize=True
        ).table()
    ]
    assert_close(selection.lasso_path(spark, data_dir), expected)


def test_forward_selection(spark, data_dir, train):
    fit_rows, validation = split(train, "validation")
    selected, expected = [], []
    for step in range(1, 7):
        candidates = [name for name in FEATURES if name not in selected]
        scores = [
            fit(fit_rows, *RIDGE, features=[*selected, name]).rmse(validation)
            for name in candidates
        ]
        selected.append(candidates[scores.index(min(scores))])
        expected.append((step, selected[-1], min(scores)))
    assert_close(selection.forward_feature_selection(spark, data_dir), expected)


def test_drop_one_importance(spark, data_dir, train, test):
    baseline_rmse = fit(train, *RIDGE).rmse(test)
    ablation_rmse = {
        name: fit(train, *RIDGE, features=[f for f in FEATURES if f != name]).rmse(test)
        for name in FEATURES
    }
    expected = [
        (name, baseline_rmse, rmse, rmse / baseline_rmse)
        for name, rmse in ablation_rmse.items()
    ]
    assert_close(selection.drop_one_importance(spark, data_dir), expected)


def test_bootstrap_matches_resampling_with_replacement(spark, data_dir, train):
    resamples = (
        train.sample(frac=1, replace=True, random_state=seed) for seed in range(400)
    )
    weights = pd.DataFrame(
        [fit(resample, *LASSO).weights for resample in resamples], columns=FEATURES
    )
    report = selection.bootstrap_coefficient_stability(spark, data_dir).collect()
    assert [row.feature for row in report] == FEATURES
    for row in report:
        estimates = weights[row.feature]
        assert row.selected_share == pytest.approx((estimates != 0).mean(), abs=0.15)
        if row.selected_share >= 0.5:
            assert row.mean_coefficient == pytest.approx(
                estimates.mean(), abs=0.4 * estimates.std()
            )
            assert row.sd_coefficient == pytest.approx(estimates.std(), rel=0.3)


def test_best_params(spark, data_dir, train):
    grid = list(itertools.product([0.1, 0.01], [False, True], [0.0, 0.5, 1.0]))
    best_values = [str(value).lower() for value in grid[holdout_search(train, grid)[2]]]
    assert_rows(
        tuning.best_params(spark, data_dir),
        zip(["regParam", "fitIntercept", "elasticNetParam"], best_values),
    )


def test_candidate_coefficients(spark, data_dir, train):
    expected = [
        (param_id, *row)
        for param_id, model in enumerate(holdout_search(train)[0])
        for row in model.table()
    ]
    assert_close(tuning.candidate_coefficients(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, train, test, tmp_path):
    combinations = itertools.product(
        [True, False], [0.001, 0.01, 0.1, 1.0, 10.0], [0.0, 0.25, 0.5, 0.75, 1.0]
    )
    grid = [(reg, intercept, alpha) for intercept, reg, alpha in combinations]
    folds = (uniform_hashes(train.result_id, "fold") * 10).astype(int)
    splits = [(train[folds != fold], train[folds == fold]) for fold in range(10)]
    scores = [
        statistics.fmean(
            fit(fit_rows, *params).rmse(holdout) for fit_rows, holdout in splits
        )
        for params in grid
    ]
    best = scores.index(min(scores))
    refit = fit(train, *grid[best])
    expected = [
        (i, *grid[i], scores[i], refit.rmse(test) if i == best else None)
        for i in range(50)
    ]
    assert_close(
        tuning.cross_validated_search(spark, data_dir, output=str(tmp_path)), expected
    )

    store = RunStore(spark, str(tmp_path))
    assert_close(
        store.load_model(store.table(RUNS).first().run_id).coefficient_table(spark),
        refit.table(),
    )


def test_cross_validation_by_race(spark, data_dir, rows):
    folds = (uniform_hashes(rows.race_id, "fold") * 10).astype(int)
    expected = [
        (
            step,
            fold,
            holdout.race_id.nunique(),
            len(holdout),
            fit(rows[folds != fold], 1.0, True, alpha).rmse(holdout),
        )
        for fold, holdout in rows.groupby(folds)
        for step, alpha in enumerate(ALPHA_VALUES)
    ]
    assert_close(tuning.race_grouped_cross_validation(spark, data_dir), expected)


def test_alpha_sweep(spark, data_dir, train, test):
    scores = [fit(train, *params).rmse(test) for params in ALPHA_SWEEP]
    top_indices = sorted(range(11), key=scores.__getitem__)[:3]
    report = experiments.tracked_alpha_sweep(spark, data_dir)
    assert_close(
        report.drop("run_id"),
        [(i + 1, *ALPHA_SWEEP[i], scores[i], i in top_indices) for i in range(11)],
    )
    assert report.select("run_id").distinct().count() == 11


def test_grid_search(spark, data_dir, train, test):
    _, scores, best = holdout_search(train)
    expected = (
        best,
        *FULL_GRID[best],
        scores[best],
        fit(train, *FULL_GRID[best]).rmse(test),
    )
    assert_close(
        experiments.tracked_grid_search(spark, data_dir).drop("run_id"), [expected]
    )


def test_tuned_predictions(spark, data_dir, train, test):
    model = fit(train, *FULL_GRID[holdout_search(train)[2]])
    expected = columns_to_rows(
        test.result_id, test[FEATURES].astype(float), test[LABEL], model.predict(test)
    )
    assert_close(experiments.tuned_model_predictions(spark, data_dir), expected)


def test_trial_scores(spark, data_dir, train):
    validation = split(train, "validation")[1]
    expected = [
        (
            param_id,
            *FULL_GRID[param_id],
            *model.metrics(validation, "mse", "rmse", "mae", "r2"),
        )
        for param_id, model in enumerate(holdout_search(train)[0])
    ]
    assert_close(experiments.holdout_trial_scores(spark, data_dir), expected)


def test_reloaded_model_scores_labelled_and_unlabelled_rows(spark, data_dir, train):
    raw = read_rows(data_dir, "race_results")
    labels = {row["result_id"]: to_integer(row[LABEL]) for row in raw}
    scorable = parse_valid_results(raw, ["result_id", *FEATURES])
    predictions = columns_to_rows(
        scorable.result_id, fit(train, *RIDGE).predict(scorable)
    )
    assert_close(
        experiments.model_roundtrip(spark, data_dir),
        [(key, labels[key], p) for key, p in predictions],
    )


def test_error_histogram_artifact(spark, data_dir, train, test):
    buckets = Counter(math.floor(error) for error in fit(train, *RIDGE).errors(test))
    expected = [(bucket, count, count / len(test)) for bucket, count in buckets.items()]
    assert_close(experiments.run_artifacts(spark, data_dir), expected)


def test_house_prices(spark, data_dir):
    listings = pd.DataFrame(read_rows(data_dir, "house_listings"))
    train, test = split(listings[np.isfinite(listings).all(axis=1)], key="listing_id")
    expected = []
    for feature_cols in (["bedrooms"], ["bedrooms", "bathrooms"]):
        model = fit(train, features=feature_cols, label="price")
        weights = [*model.weights.tolist(), None][:2]
        metrics = model.metrics(test, "mse", "rmse", "mae", "r2")
        expected.append(
            (
                ",".join(feature_cols),
                len(train),
                len(test),
                model.intercept,
                *weights,
                *metrics,
            )
        )
    assert_close(experiments.house_price_runs(spark, data_dir).drop("run_id"), expected)


def test_full_experiment_from_csv(spark, data_dir):
    train, test = split(
        parse_valid_results(
            run_sql(data_dir, ACCEPTED_LINES_SQL), ["result_id", LABEL, *FEATURES]
        )
    )
    run_params = [*ALPHA_SWEEP, FULL_GRID[holdout_search(train)[2]]]
    scores = [fit(train, *params).rmse(test) for params in run_params]
    best = scores.index(min(scores))
    expected = [
        (i + 1, *run_params[i], len(train), len(test), scores[i], i == best)
        for i in range(12)
    ]
    assert_close(
        experiments.full_experiment_from_csv(spark, data_dir).drop("run_id"), expected
    )


def test_streaming_refit(spark, data_dir):
    merged_results = parse_valid_results(
        run_sql(data_dir, MERGED_RESULTS_SQL), [LABEL, *FEATURES]
    )
    assert_close(
        streams.stream_refit_model(spark, data_dir),
        fit(merged_results, *EVEN_MIX).table(),
    )


def test_timezone_aware_epochs(spark, data_dir):
    zones = zoneinfo.available_timezones() - {"localtime"}

    def to_epoch_seconds(day, time_str, zone):
        if (
            day
            and zone in zones
            and re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}", time_str or "")
        ):
            return int(
                datetime.combine(
                    day, time.fromisoformat(time_str), zoneinfo.ZoneInfo(zone)
                ).timestamp()
            )
        return None

    expected = []
    for race in read_rows(data_dir, "races"):
        day = to_date(race["race_date"])
        midnight = to_epoch_seconds(day, "00:00:00", "America/Los_Angeles")
        expected.append(
            (
                race["race_id"],
                midnight,
                to_epoch_seconds(day, race["start_time"], race["time_zone"]),
            )
        )
    assert_rows(timing.zoned_race_epochs(spark, data_dir), expected)


def assert_near_quantiles(estimates, probabilities, values):
    values = np.sort(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - probability * len(values)).min() <= 0.01 * len(values) + 1


def test_approx_column_profile(spark, data_dir):
    cleaned = run_sql(data_dir, CLEANED_RESULTS_SQL)
    report = profiling.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in report] == list(cleaned[0])
    for name, n_values, n_distinct, *quartiles in report:
        values = [row[name] for row in cleaned if row[name] is not None]
        assert n_values == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert_near_quantiles(quartiles, [0.25, 0.5, 0.75], values)


def test_lap_quantiles(spark, data_dir):
    times_by_driver = defaultdict(list)
    for lap in read_rows(data_dir, "lap_times"):
        if (millis := to_millis(lap["lap_time"])) is not None:
            times_by_driver[lap["driver_id"]].append(millis)
    report = features.approx_lap_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in report) == sorted(
        (driver, len(times)) for driver, times in times_by_driver.items()
    )
    for driver, _, *quantiles in report:
        assert_near_quantiles(quantiles, [0.1, 0.5, 0.9], times_by_driver[driver])


def test_keyless_split(spark, data_dir):
    lap_counts = Counter(
        tuple(lap.values()) for lap in read_rows(data_dir, "lap_times")
    )
    assigned = features.random_split_keyless(spark, data_dir).collect()
    assert Counter(row[:-1] for row in assigned) == lap_counts
    assert len(set(assigned)) == len(lap_counts)
    rows_by_driver = defaultdict(list)
    for row in assigned:
        rows_by_driver[row.driver_id].append(row)
    for rows in [
        assigned,
        *(group for group in rows_by_driver.values() if len(group) >= 400),
    ]:
        n_test = sum(row.subset == "test" for row in rows)
        assert abs(n_test - len(rows) / 10) <= 2 * math.sqrt(
            sum(count**2 for count in Counter(rows).values())
        )
    assert len({row for row in assigned if row.subset == "test"}) == pytest.approx(
        len(lap_counts) / 10, rel=0.25
    )
