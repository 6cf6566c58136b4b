"""Validate models and approximations against brute-force NumPy results or held-out days."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, when

from dailybars.errors import NotConvergedError
from dailybars.models import price_direction
from dailybars.models.correlated_pairs import (
    find_candidate_pairs,
    find_correlated_pairs,
)
from dailybars.models.leading_factor import compute_leading_factor
from dailybars.models.next_day import forecast_large_moves, forecast_volume
from dailybars.models.price_direction import (
    FEATURES,
    build_direction_examples,
    forecast_direction,
)
from dailybars.models.profile_clusters import cluster_profiles
from dailybars.models.return_vectors import ReturnVectors
from dailybars.models.unusual_days import detect_anomalous_days
from dailybars.plans import analytics, forecasts, sql
from dailybars.sources.dataset import load_bars
from tests.compare import assert_same_rows, rows, run_sql
from tests.made_up import bar, bars_from_returns, make_delivered_bar, weekdays

SPLIT_DATE = "2022-03-01"
KEYS = ["isin", "trade_date"]


@pytest.fixture(params=["captured", "odd"])
def history(request, data_root, odd_dir) -> str:
    return str(data_root / "sf0.01" if request.param == "captured" else odd_dir)


def select(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql.prepend_ctes(statement), data_dir).to_pandas()


def result(df, *index_cols: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


def load_valid_days(data_dir: str) -> pd.DataFrame:
    return select("SELECT * FROM sound_days", data_dir).set_index(KEYS).sort_index()


def centred_returns(data_dir: str, min_returns: int) -> pd.DataFrame:
    returns = select("SELECT * FROM day_returns", data_dir)
    wide = returns.pivot(index="isin", columns="trade_date", values="daily_return")
    wide = wide[wide.count(axis=1) >= min_returns]
    return (
        wide.sub(wide.mean(axis=1), axis=0)
        .mul(wide.nunique(axis=1) > 1, axis=0)
        .fillna(0)
    )


def lagged_rolling_mean(values: pd.Series, window_days: int) -> pd.Series:
    return values.groupby("isin").transform(
        lambda group: group.shift().rolling(window_days).mean()
    )


def split(examples: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    complete_rows = examples.dropna()
    is_training = complete_rows.index.get_level_values("trade_date") < SPLIT_DATE
    return complete_rows[is_training], complete_rows[~is_training]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_bar_size_quantile_rank_error_is_within_half_percent(spark, history):
    volumes = select("SELECT isin, traded_volume FROM sound_bars", history).groupby(
        "isin"
    )
    estimates = result(
        analytics.approx_bar_size_quantiles(spark, history), "isin", "percent_point"
    )
    assert len(estimates) == 3 * volumes.ngroups
    for (isin, percentile), (count, estimate) in estimates.iterrows():
        isin_volumes = volumes.get_group(isin)["traded_volume"]
        assert count == len(isin_volumes) and (isin_volumes == estimate).any()
        assert (isin_volumes < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (isin_volumes <= estimate).sum() >= (
            percentile / 100 - 0.005
        ) * count - 1


def test_approx_active_securities_is_within_five_percent_of_exact_count(spark, history):
    expected = select(
        "SELECT period_type, strftime(date_trunc(period_type, moment), '%Y-%m-%d') AS period_start,"
        " count(*) AS bar_count, count(DISTINCT isin) AS securities"
        " FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_type FROM sound_bars)"
        " GROUP BY ALL ORDER BY ALL",
        history,
    ).set_index(["period_type", "period_start"])
    actual = result(
        analytics.approx_active_securities(spark, history), *expected.index.names
    )
    assert actual["bar_count"].equals(expected["bar_count"])
    np.testing.assert_allclose(
        actual["securities_estimate"], expected["securities"], rtol=0.05
    )


@pytest.mark.parametrize("max_gram_days", [4096, 1])
def test_leading_factor_matches_first_singular_vector(spark, history, max_gram_days):
    vectors = centred_returns(history, 20)
    loadings = vectors @ np.linalg.svd(vectors).Vh[0]
    loadings *= np.sign(loadings.sum())
    actual = result(
        compute_leading_factor(load_bars(spark, history), max_gram_days=max_gram_days),
        "isin",
    )
    assert actual.index.equals(vectors.index)
    np.testing.assert_allclose(actual["loading"], loadings, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained_share"], loadings**2 / (vectors**2).sum(axis=1), atol=1e-8
    )


def find_similar_pairs(vectors: pd.DataFrame) -> dict[tuple[str, str], float]:
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).dropna()
    cosines = unit_vectors @ unit_vectors.T
    pairs = combinations(sorted(unit_vectors.index), 2)
    return {pair: cosines.at[pair] for pair in pairs if cosines.at[pair] >= 0.8}


def test_correlated_pairs_match_brute_force_search(spark, history):
    actual = result(
        forecasts.approx_correlated_pairs(spark, history), "isin_a", "isin_b"
    )
    assert actual["correlation"].to_dict() == pytest.approx(
        find_similar_pairs(centred_returns(history, 30))
    )


def test_all_correlated_pairs_are_found_despite_bucket_skew(frame):
    rng = np.random.default_rng(3)
    returns = rng.normal(0, 0.01, (150, 35))
    returns[:50] = returns[0] + rng.normal(0, 0.004, (50, 35))
    vectors = pd.DataFrame(returns, index=[f"S{i:03d}" for i in range(150)])
    bars = frame(bars_from_returns(dict(zip(vectors.index, returns))))
    expected = find_similar_pairs(vectors.sub(vectors.mean(axis=1), axis=0))
    actual = result(find_correlated_pairs(bars, slice_size=20), "isin_a", "isin_b")
    assert len(expected) > 500
    assert actual["correlation"].to_dict() == pytest.approx(expected)


def test_candidate_search_prunes_most_pairs_despite_common_market_factor(spark):
    rng = np.random.default_rng(4)
    num_securities = 3000
    returns = 0.65 * rng.normal(size=63) + rng.normal(size=(num_securities, 63))
    returns[:300] = returns[300:600] + rng.normal(0, 0.8, (300, 63))
    isins = [f"S{i:04d}" for i in range(num_securities)]
    table = pa.table(
        {
            "isin": isins,
            "vector": list(returns),
            "squared_length": [1.0] * num_securities,
        }
    )
    vectors = ReturnVectors(spark.createDataFrame(table), num_securities, 63)
    candidates = set(rows(find_candidate_pairs(vectors, 0.8, 1e-4, 1024, 0)))

    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    expected = {
        (isins[a], isins[b])
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.8, 1))
    }
    assert len(expected) > 100 and expected <= candidates
    assert len(candidates) < 0.01 * num_securities * (num_securities - 1) / 2


def test_volume_forecast_is_comparable_to_ols_baseline(spark, history):
    log_volume = np.log1p(load_valid_days(history)["total_volume"])
    columns = {
        "true": log_volume,
        "one": 1.0,
        "last": lagged_rolling_mean(log_volume, 1),
        "five": lagged_rolling_mean(log_volume, 5),
    }
    training, held_out = split(pd.DataFrame(columns))
    baseline = (
        held_out.iloc[:, 1:]
        @ np.linalg.lstsq(training.iloc[:, 1:], training["true"])[0]
    )

    actual = result(forecasts.volume_forecast(spark, history), *KEYS)
    assert actual.index.equals(held_out.index)
    np.testing.assert_allclose(actual["log_volume"], held_out["true"])
    error = np.linalg.norm(actual["predicted_log_volume"] - held_out["true"])
    assert error <= 1.05 * np.linalg.norm(baseline - held_out["true"])


def test_large_move_forecast_is_comparable_to_rolling_range_baseline(spark, history):
    days = load_valid_days(history)
    ranges = days["high_price"] / days["low_price"]
    training, held_out = split(
        pd.DataFrame({"large": ranges > 1.03, "five": lagged_rolling_mean(ranges, 5)})
    )
    labels = held_out["large"]

    actual = result(forecasts.large_move_forecast(spark, history), *KEYS)
    probability = actual["probability"]
    assert actual["large_move"].equals(labels) and probability.between(0, 1).all()
    assert (
        area_under_curve(probability, labels)
        >= area_under_curve(held_out["five"], labels) - 0.03
    )
    baseline_brier_score = ((training["large"].mean() - labels) ** 2).mean()
    assert ((probability - labels) ** 2).mean() <= 1.01 * baseline_brier_score


@pytest.mark.parametrize("forecast", [forecast_volume, forecast_large_moves])
def test_forecast_has_no_same_day_or_future_data_leakage(spark, data_root, forecast):
    bars = load_bars(spark, str(data_root / "sf0.001"))
    factor = when(col("trade_date") >= "2022-03-10", 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: col(name) * factor for name in ("traded_volume", "max_price")}
    )

    def predict_through_cutoff(df):
        scored_df = forecast(df, SPLIT_DATE).where(col("trade_date") <= "2022-03-10")
        return scored_df.select(*KEYS, scored_df.columns[-1]).toArrow()

    assert_same_rows(
        predict_through_cutoff(perturbed_bars), predict_through_cutoff(bars)
    )


def test_models_handle_zero_variance_input(frame):
    bars = frame(bar(day) for day in weekdays(45))
    predictions = rows(forecast_volume(bars, SPLIT_DATE), "predicted_log_volume")
    assert predictions == [(pytest.approx(np.log(2)),)] * 4
    assert forecast_large_moves(bars, SPLIT_DATE).isEmpty()
    assert detect_anomalous_days(bars, SPLIT_DATE).isEmpty()
    assert rows(compute_leading_factor(bars), "loading", "explained_share") == [
        (0.0, None)
    ]


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, history):
    days = load_valid_days(history)
    features = {
        "move": np.log(days["close_price"]).groupby("isin").diff(),
        "range": np.log(days["high_price"] / days["low_price"]),
        "surge": np.log1p(days["total_volume"]).groupby("isin").diff(),
    }
    training, held_out = split(pd.DataFrame(features))
    centred = (held_out - training.mean()).to_numpy()
    scores = (centred @ np.linalg.inv(training.cov()) * centred).sum(axis=1)

    actual = result(forecasts.unusual_day_scores(spark, history), *KEYS)
    assert actual.index.equals(held_out.index)
    np.testing.assert_allclose(actual["score"], scores)
    np.testing.assert_array_equal(actual["unusual"], scores > 16.27)


def test_garch_fits_maximize_likelihood_over_parameter_grid(spark, history):
    def evaluate_garch(returns, alpha, beta):
        long_run_variance = variance = sum(value**2 for value in returns) / len(returns)
        log_likelihood = 0.0
        for value in returns:
            log_likelihood -= (np.log(variance) + value**2 / variance) / 2
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * value**2
                + beta * variance
            )
        return log_likelihood, np.sqrt(variance)

    returns_by_isin = select(
        "SELECT isin, list(daily_return ORDER BY trade_date) AS series FROM day_returns"
        " GROUP BY isin HAVING count(*) >= 40 AND bool_or(daily_return <> 0) ORDER BY isin",
        history,
    ).set_index("isin")["series"]
    grid = np.array([(a / 50, b / 50) for a in range(50) for b in range(50 - a)]).T
    fits = result(forecasts.volatility_model_forecast(spark, history), "isin")
    assert fits.index.equals(returns_by_isin.index)
    for fit, returns in zip(fits.itertuples(), returns_by_isin):
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.98
        assert (fit.observations, fit.long_run_variance) == (
            len(returns),
            pytest.approx(np.mean(returns**2)),
        )
        expected = evaluate_garch(returns, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(expected)
        assert fit.log_likelihood >= evaluate_garch(returns, *grid)[0].max() - 1e-9


def test_kmeans_converges_with_cost_near_best_random_restart(spark, history):
    bars = select("SELECT isin, hour(moment) AS hour FROM sound_bars", history)
    counts = pd.crosstab(bars["isin"], bars["hour"])
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def squared_distances(centroids):
        return ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    def compute_kmeans_cost(centroids):
        for _ in range(15):
            centroids = profiles.groupby(
                squared_distances(centroids).argmin(axis=1)
            ).mean()
        return squared_distances(centroids).min(axis=1).sum()

    actual = result(forecasts.trading_profile_clusters(spark, history), "isin")
    clusters = profiles.groupby(actual["cluster_label"])
    assert actual["bar_count"].equals(counts.sum(axis=1))
    assert clusters.ngroups == 4 and all(
        label == members.index.min() for label, members in clusters
    )
    squared_errors = ((profiles - clusters.transform("mean")) ** 2).sum(axis=1)
    np.testing.assert_allclose(actual["squared_distance"], squared_errors, atol=1e-12)
    assert (
        squared_errors <= squared_distances(clusters.mean()).min(axis=1) + 1e-12
    ).mean() >= 0.99
    best_cost = min(
        compute_kmeans_cost(profiles.sample(4, random_state=seed))
        for seed in range(100)
    )
    assert squared_errors.sum() <= 1.05 * best_cost


def test_fewer_distinct_profiles_than_clusters(frame):
    bar_specs = {
        "A": ("08:00", 50),
        "B": ("08:30", 70),
        "C": ("23:59", 50),
        "RARE": ("12:00", 49),
    }
    bars = frame(
        bar(time=time, isin=isin)
        for isin, (time, count) in bar_specs.items()
        for _ in range(count)
    )
    assert rows(cluster_profiles(bars)) == [
        ("A", 50, "A", 0.0),
        ("B", 70, "A", 0.0),
        ("C", 50, "C", 0.0),
    ]


def test_direction_forecast_learns_signal_and_adapts_to_regime_change(frame):
    # The intrabar return predicts the day's drift for the first six days, then the signal inverts.
    rng, days = np.random.default_rng(5), weekdays(12)
    bars = []
    for day_index, day in enumerate(days):
        for isin, drift in zip("ABCD", rng.permutation([1, 1, -1, -1])):
            for hour in range(8, 16):
                price = 100 * np.exp(rng.normal(0, 0.01))
                signal = 0.01 * drift * (1 if day_index < 6 else -1) + rng.normal(
                    0, 0.004
                )
                start_price = price / (1 + signal)
                next_price = price * (1 + 0.002 * drift)
                bars.append(
                    make_delivered_bar(
                        day, f"{hour:02d}:00", price, isin=isin, start_price=start_price
                    )
                )
                bars.append(
                    make_delivered_bar(day, f"{hour:02d}:20", next_price, isin=isin)
                )
    bars += [bar(days[4], "9.05"), bar(days[4], price=0.0), bar(None), bars[100]]

    predictions = forecast_direction(frame(bars), training_days=3).toArrow().to_pandas()
    assert sorted(set(predictions["trade_date"])) == days[3:]
    assert (predictions["trained_through"] < predictions["trade_date"]).all()
    assert (
        predictions["rose"].isna().equals(predictions["bar_time"].str.endswith(":20"))
    )
    labelled = predictions.dropna()
    is_correct = (labelled["probability"] > 0.5) == labelled["rose"]
    accuracy = is_correct.groupby(labelled["trade_date"]).mean()
    assert accuracy[days[3:6] + days[9:]].min() > 0.85
    assert accuracy[days[6]] < 0.15


def test_direction_model_matches_logistic_regression_on_preceding_days(spark, history):
    bars = load_bars(spark, history)
    examples = result(
        build_direction_examples(bars, 30), "trade_date", "isin", "bar_time"
    )
    *training_dates, test_date = examples.index.levels[0][20:26]
    on_time_bars = bars.where(
        col("delivered_at").cast("date").cast("string") <= col("trade_date")
    )
    training = (
        result(build_direction_examples(on_time_bars, 30), *examples.index.names)
        .loc[training_dates]
        .dropna()
    )
    features = training[list(FEATURES)].to_numpy()
    labels = training["rose"].to_numpy(float)
    weights = np.zeros(len(FEATURES))
    step_size = 1 / (np.square(features).sum() / 4 + 1)
    for _ in range(20_000):
        weights += step_size * (
            features.T @ (labels - 1 / (1 + np.exp(-features @ weights))) - weights
        )

    actual = result(forecast_direction(bars), *examples.index.names).loc[test_date]
    expected = 1 / (1 + np.exp(-examples.loc[test_date, list(FEATURES)] @ weights))
    np.testing.assert_allclose(actual["probability"], expected, atol=1e-4)


def test_direction_forecast_has_no_lookahead_bias(spark, data_root):
    bars = load_bars(spark, str(data_root / "sf0.001"))
    within_cutoff = concat("trade_date", "bar_time") <= "2022-02-1512:00"
    full_history_forecast = (
        forecast_direction(bars).where(within_cutoff).drop("rose").toArrow()
    )
    assert full_history_forecast.num_rows > 1000
    assert_same_rows(
        forecast_direction(bars.where(within_cutoff)).drop("rose").toArrow(),
        full_history_forecast,
    )


def test_direction_model_ignores_late_bars_and_raises_if_not_converged(
    frame, monkeypatch
):
    day1, day2 = weekdays(2)
    on_time_bars = [
        make_delivered_bar(day1, "09:00", 10.0),
        make_delivered_bar(day1, "09:10", 11.0),
        make_delivered_bar(day2),
    ]
    forecast_with_late_bar = forecast_direction(
        frame([*on_time_bars, bar(day1, "09:20", 5.0)]), training_days=1
    )
    assert rows(forecast_with_late_bar) == rows(
        forecast_direction(frame(on_time_bars), training_days=1)
    )
    monkeypatch.setattr(price_direction, "_MAX_STEPS", 1)
    with pytest.raises(NotConvergedError):
        forecast_direction(frame(on_time_bars), training_days=1)


def test_direction_forecast_brier_score_is_near_chance_level(spark, data_root):
    predictions = forecasts.price_direction_forecast(
        spark, str(data_root / "sf0.01")
    ).dropna()
    squared_error = F.pow(col("probability") - col("rose").cast("double"), 2)
    assert predictions.agg(avg(squared_error)).first()[0] == pytest.approx(
        0.25, abs=0.01
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_active_securities,
        analytics.approx_bar_size_quantiles,
        forecasts.approx_correlated_pairs,
        forecasts.large_move_forecast,
        forecasts.leading_return_factor,
        forecasts.price_direction_forecast,
        forecasts.trading_profile_clusters,
        forecasts.unusual_day_scores,
        forecasts.volatility_model_forecast,
        forecasts.volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []
