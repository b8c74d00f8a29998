"""Compare the fitted models with NumPy reference implementations."""

import datetime
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from marketmill.plans.funding import follow_on
from marketmill.plans.funding import queries as funding
from marketmill.plans.ranking import duckdb_sql, models, tuning
from marketmill.plans.ranking import queries as ranking
from marketmill.plans.ranking.job import main_spec
from marketmill.sources.catalog import read_tables
from tests.support import funding_model
from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_input_rows,
    fetch_sql_rows,
    to_tuples,
)
from tests.support.series_model import group_values_by_key

ROUNDS_SCHEMA = "json_url string, round_no int, funded_year int, amount int"
MONTHS = ranking.MONTH_ENDS
FOUR_FACTOR_SPEC = main_spec(ranking.VALUATION_DATE)
SIX_FACTOR_SPEC = main_spec(
    ranking.VALUATION_DATE, net_margin=True, earnings_growth=True
)


def test_rank_weights_match_ridge_regression(spark, tables, output):
    examples = fetch_sql_rows(
        tables,
        f"""WITH closes AS (FROM ({duckdb_sql.CURRENT_QUOTES}) WHERE adj_close > 0),
            targets AS (
                SELECT ticker_symbol, arg_max(b.adj_close / a.adj_close - 1, b.eod_date) AS target
                FROM closes a JOIN closes b USING (ticker_symbol)
                WHERE a.eod_date = '2012-03-08' AND b.eod_date > a.eod_date GROUP BY ALL),
            eod_prices AS (FROM main.eod_prices WHERE eod_date <= '2012-03-08')
            SELECT * EXCLUDE (ticker_symbol, norm_rank)
            FROM ({duckdb_sql.BEST_ROW_PER_TICKER}) LEFT JOIN targets USING (ticker_symbol)""",
    )
    data = np.array(examples, dtype=float)
    data[:, :4] /= data[:, :4].max(axis=0)
    data = data[~np.isnan(data[:, 4])]
    features = np.insert(data[:, :4], 0, 1, axis=1)
    n = len(data)
    penalty = np.diag([0, *[0.001 * n] * 4])
    expected = np.linalg.solve(features.T @ features + penalty, features.T @ data[:, 4])

    inputs = read_tables(spark, tables, FOUR_FACTOR_SPEC.inputs)
    models.fit_rank_weights(inputs, ranking.VALUATION_DATE, output)
    terms = ["intercept", *(f.rank_column for f in FOUR_FACTOR_SPEC.growth_factors)]
    terms.append("price_to_deps_rank")
    assert_same_rows(
        output.read_table("rank_weights"), zip(terms, expected, [n] * 5), 1e-7
    )


def test_clusters_use_score_percentiles_and_are_compact_and_deterministic(
    spark, tables
):
    percentile_exprs = ", ".join(
        f"(row_number() OVER (ORDER BY round({score}, 9), ticker_symbol) - 0.5) / count(*) OVER ()"
        for score in ("sharpe_ratio", "revenue", "free_cash_flow")
    )
    sql = f"""SELECT ticker_symbol, {percentile_exprs} FROM ({duckdb_sql.RETURN_SCORES}) JOIN (
                  SELECT ticker_symbol, max(score) FILTER (measure = 'revenue') AS revenue,
                         max(score) FILTER (measure = 'free_cash_flow') AS free_cash_flow
                  FROM ({duckdb_sql.FISCAL_SCORES}) GROUP BY ALL) USING (ticker_symbol)
              WHERE sharpe_ratio + revenue + free_cash_flow IS NOT NULL"""
    clusters = to_tuples(ranking.ticker_factor_clusters(spark, tables))
    assert_same_rows([row[:4] for row in clusters], fetch_sql_rows(tables, sql))
    points = np.array([row[1:4] for row in clusters])
    assert (
        sum(row[5] ** 2 for row in clusters)
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(ranking.ticker_factor_clusters(spark, tables), clusters)


@pytest.mark.parametrize("n_tickers", [1, 40])
def test_assigns_each_ticker_to_nearest_saved_centroid(spark, output, n_tickers):
    rng = random.Random(10)
    scores = {
        name: create_df(
            spark,
            "ticker_symbol int, score double",
            [(n, rng.random()) for n in range(n_tickers)],
        )
        for name in models.STYLE_FEATURES
    }
    clusters = to_tuples(models.cluster_styles(scores, output))
    centroids = to_tuples(output.read_table("style_centres"))
    assert len(clusters) == n_tickers and len(centroids) <= 6
    for _, *point, cluster_id, distance in clusters:
        nearest = min((math.dist(point, centroid), n) for n, *centroid in centroids)
        assert (distance, cluster_id) == pytest.approx(nearest)


def test_follow_on_probabilities_match_newton_method_fit(spark, tables):
    rounds = [
        r
        for r in funding_model.typed_rounds(read_input_rows(tables, "crawl_pages"))
        if r.year
    ]
    years_by_url = group_values_by_key((r.url, r.year) for r in rounds)
    rounds = [r for r in rounds if r.amount]
    labels = np.array(
        [any(0 < year - r.year <= 2 for year in years_by_url[r.url]) for r in rounds]
    )
    prior_round_counts = [
        sum(year < r.year for year in years_by_url[r.url]) for r in rounds
    ]
    features = np.array(
        [
            [1, math.log(float(r.amount) / 1e6), n]
            for r, n in zip(rounds, prior_round_counts)
        ]
    )
    is_training = np.array([r.year <= 2008 for r in rounds])

    x = features[is_training]
    y = labels[is_training]
    weights = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01]) * len(y)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ weights)
    columns = (is_training, labels, 1 / (1 + np.exp(-features @ weights)))
    expected = [
        (r.url, r.number, *row)
        for r, *row in zip(rounds, *(c.tolist() for c in columns))
    ]
    assert_same_rows(
        funding.follow_on_funding_model(spark, tables), expected, tolerance=1e-6
    )


def test_follow_on_model_is_saved_and_evaluated_on_next_year(spark, output):
    years_by_url = {
        "a": [2006, 2007],
        "b": [2008],
        "c": [2007, 2009],
        "d": [2009, 2010],
    }
    rows = [
        (url, n, year, 10**6 * n)
        for url in years_by_url
        for n, year in enumerate(years_by_url[url], 1)
    ]
    follow_on.score_follow_on(create_df(spark, ROUNDS_SCHEMA, rows), 2008, output)
    assert (
        LogisticRegressionModel.load(output.path_of("follow_on_model")).numFeatures == 2
    )
    metrics = output.read_table("follow_on_quality").first()
    assert (metrics.n_rounds, metrics.followed_share, metrics.accuracy) == (2, 0.5, 1.0)


def test_probability_is_null_for_single_class_training_data(spark, output):
    rounds = create_df(
        spark, ROUNDS_SCHEMA, [("a", 1, 2005, 9), ("b", 1, 2010, 9), ("b", 2, 2011, 9)]
    )
    scored_df = follow_on.score_follow_on(rounds, 2008, output)
    assert [row.probability for row in scored_df.collect()] == [None] * 3


def test_each_trial_selects_top_tickers_by_weighted_rank(spark):
    rng = random.Random(11)
    ranks = list(zip(*(rng.sample(range(1, 200), 60) for _ in tuning.FACTORS)))
    returns = [rng.gauss(0, 0.1) for _ in ranks]
    candidates = tuning.default_candidates()
    expected = []
    for candidate_id, weights in enumerate(candidates):
        top_tickers = sorted(
            range(60), key=lambda n: (np.square(ranks[n]) @ weights, n)
        )[:5]
        expected.append(
            (
                candidate_id,
                MONTHS[0],
                5,
                round(statistics.mean(returns[n] for n in top_tickers), 9),
            )
        )

    key_schema = "as_of date, ticker_symbol int"
    schema = ", ".join([key_schema, *(f"{name} bigint" for name in tuning.FACTORS)])
    ranks_df = create_df(
        spark,
        schema,
        [(MONTHS[0], n, *ticker_ranks) for n, ticker_ranks in enumerate(ranks)],
    )
    forward_returns_df = create_df(
        spark,
        f"{key_schema}, forward_return double",
        zip([MONTHS[0]] * 60, range(60), returns),
    )
    assert_same_rows(
        tuning.run_trials(ranks_df, forward_returns_df, candidates, size=5), expected
    )


def test_walk_forward_selects_best_candidate_from_prior_months(spark):
    returns_by_candidate = {0: [0.25, 0.25, 0.0, 0.5], 1: [0.0, 0.0, 1.0, -1.0]}
    rows = [
        (n, month, test_return)
        for n, returns in returns_by_candidate.items()
        for month, test_return in zip(MONTHS, returns)
    ]
    selected_df = tuning.walk_forward(
        create_df(spark, "candidate int, as_of date, test_return double", rows), 2
    )
    actual = selected_df.select("as_of", "candidate", "test_return", "baseline_return")
    assert_same_rows(actual, [(MONTHS[2], 0, 0.0, 0.0), (MONTHS[3], 1, -1.0, 0.5)])


def test_weight_search_has_no_lookahead_bias(spark, data_dir, output):
    inputs = read_tables(spark, data_dir, SIX_FACTOR_SPEC.inputs)
    cutoff = datetime.date(2011, 9, 30)
    inputs["eod_prices"] = inputs["eod_prices"].filter(f"eod_date <= '{cutoff}'")
    point_in_time_df = tuning.search_weights(
        inputs, [month for month in MONTHS if month <= cutoff], output
    )
    full_history_df = ranking.ranking_weight_search(spark, data_dir).filter(
        f"as_of <= '{cutoff}'"
    )
    columns = ["as_of", *tuning.WEIGHTS, "training_return"]
    assert point_in_time_df.count() == 4
    assert_same_rows(
        full_history_df.select(*columns), point_in_time_df.select(*columns)
    )
