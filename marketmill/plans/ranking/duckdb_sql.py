"""DuckDB SQL reference implementations of the rankings, to validate the Spark jobs independently."""


def _growth(
    table: str, time_col: str, value_col: str, pair_filter: str, where: str = "true"
) -> str:
    """Build growth SQL using a row-number self-join, independent of the Spark window logic."""
    return f"""
        WITH numbered AS MATERIALIZED (
            SELECT ticker_symbol, {time_col}, CASE WHEN isfinite({value_col}) THEN {value_col} END AS amount,
                   row_number() OVER (ORDER BY ticker_symbol, {time_col}, amount NULLS LAST) AS idx
            FROM {table} WHERE ticker_symbol IS NOT NULL AND {time_col} IS NOT NULL AND {where})
        SELECT a.*, (a.amount - b.amount) / nullif(b.amount, 0) AS growth
        FROM numbered a JOIN numbered b ON b.idx = a.idx - 1 AND b.ticker_symbol = a.ticker_symbol
        WHERE {pair_filter}"""


def _returns_sql(where: str = "true") -> str:
    return _growth("eod_prices", "eod_date", "adj_close", "true", where)


def _fiscal_growth_sql(table: str, value_col: str, where: str = "true") -> str:
    return _growth(table, "period", value_col, "b.amount > 0", where)


def _score(stddev_expr: str = "stddev_pop(growth)") -> str:
    return f"CASE WHEN {stddev_expr} >= 1e-12 THEN avg(growth) / {stddev_expr} END"


def return_scores_sql(where: str) -> str:
    """Build the return score query for price rows matching the ``where`` predicate."""
    return f"""
        SELECT ticker_symbol, count(*) AS n_rows, count(growth) AS n_returns,
               avg(growth) AS avg_return,
               {_score("stddev_pop(coalesce(growth, 0))")} AS sharpe_ratio,
               {_score()} AS sharpe_skip_nulls
        FROM ({_returns_sql(where)}) GROUP BY ticker_symbol"""


def _two_factor_ranking_sql(price_filter: str, period_filter: str = "true") -> str:
    score_select = f"SELECT ticker_symbol, round({_score()}, 9) AS score FROM"
    return f"""
        SELECT *, sqrt(return_rank * return_rank + revenue_rank * revenue_rank) AS norm_rank
        FROM (
            SELECT ticker_symbol,
                   row_number() OVER (ORDER BY r.score DESC, ticker_symbol) AS return_rank,
                   row_number() OVER (ORDER BY v.score DESC, ticker_symbol) AS revenue_rank
            FROM ({score_select} ({_returns_sql(price_filter)}) GROUP BY 1) r
            JOIN ({score_select} ({_fiscal_growth_sql("fiscal_revenue", "revenue", period_filter)}) GROUP BY 1) v
            USING (ticker_symbol) WHERE r.score > 0 AND v.score > 0)"""


_MEASURES = {
    "revenue": "fiscal_revenue",
    "free_cash_flow": "fiscal_fcf",
    "net_margin": "fiscal_net_margin",
    "diluted_eps": "fiscal_eps",
}
_MONTHS = [f"{2011 + month // 12}-{month % 12 + 1:02}" for month in range(2, 16)]

QUOTE_RETURNS = _returns_sql()

RETURN_SCORES = return_scores_sql("true")

FISCAL_GROWTH = " UNION ALL ".join(
    f"""SELECT '{value_col}' AS measure, idx, ticker_symbol, period, amount, growth
        FROM ({_fiscal_growth_sql(table, value_col)})"""
    for value_col, table in _MEASURES.items()
)

FISCAL_SCORES = f"""
    SELECT measure, ticker_symbol, count(*) AS n_rows, avg(growth) AS avg_growth,
           {_score("sqrt(var_pop(growth) * if(measure = 'revenue', count(growth) / count(*), 1))")}
           AS score
    FROM ({FISCAL_GROWTH}) WHERE measure = 'revenue' OR period <> 'TTM'
    GROUP BY measure, ticker_symbol HAVING measure = 'revenue' OR count(*) > 1"""

PRICE_TO_EARNINGS = """
    SELECT ticker_symbol, CASE WHEN isfinite(close) THEN close / diluted_eps END AS price_to_deps
    FROM eod_prices JOIN fiscal_eps USING (ticker_symbol)
    WHERE eod_date = '2012-03-08' AND period = 'TTM'
      AND isfinite(diluted_eps) AND diluted_eps > 0"""

POSITIVE_SCORES = f"""
    SELECT * FROM (
        SELECT ticker_symbol, round(sharpe_ratio, 9) AS sharpe_ratio,
               round(score, 9) AS sharpe_rev_growth
        FROM ({RETURN_SCORES}) JOIN ({FISCAL_SCORES}) USING (ticker_symbol)
        WHERE measure = 'revenue')
    WHERE sharpe_ratio > 0 AND sharpe_rev_growth > 0"""

FACTOR_RANKS = f"""
    WITH fiscal AS MATERIALIZED (
        SELECT measure, ticker_symbol, round(score, 9) AS score FROM ({FISCAL_SCORES})),
    positive AS MATERIALIZED (
        SELECT ticker_symbol, round(sharpe_ratio, 9) AS return_score, score AS revenue_score
        FROM ({RETURN_SCORES}) JOIN fiscal USING (ticker_symbol)
        WHERE measure = 'revenue' AND return_score > 0 AND revenue_score > 0),
    entries (factor, ticker_symbol, score) AS (
        SELECT 'return', ticker_symbol, return_score FROM positive
        UNION ALL SELECT 'revenue', ticker_symbol, revenue_score FROM positive
        UNION ALL SELECT * FROM fiscal WHERE measure <> 'revenue'
        UNION ALL SELECT 'price_to_deps', * FROM ({PRICE_TO_EARNINGS}))
    SELECT factor,
           row_number() OVER (
               PARTITION BY factor
               ORDER BY if(factor = 'price_to_deps', score, -score) NULLS LAST, ticker_symbol
           ) AS idx,
           ticker_symbol, score
    FROM entries"""


def _combined_ranking_sql(**rank_columns: str) -> str:
    subqueries = (
        f"(SELECT ticker_symbol, idx AS {column} FROM ranks WHERE factor = '{factor}')"
        for column, factor in rank_columns.items()
    )
    return f"""
        WITH ranks AS MATERIALIZED ({FACTOR_RANKS})
        SELECT *, ({" + ".join(f"{column} * {column}" for column in rank_columns)})::DOUBLE AS norm_rank
        FROM {" NATURAL JOIN ".join(subqueries)}"""


FOUR_FACTOR_RANKING = _combined_ranking_sql(
    sharpe_ratio_rank="return",
    sharpe_revg_rank="revenue",
    sharpe_fcfg_rank="free_cash_flow",
    price_to_deps_rank="price_to_deps",
)

SIX_FACTOR_RANKING = _combined_ranking_sql(
    sharpe_ratio_rank="return",
    sharpe_revg_rank="revenue",
    sharpe_fcfg_rank="free_cash_flow",
    sharpe_nmg_rank="net_margin",
    sharpe_depsg_rank="diluted_eps",
    price_to_deps_rank="price_to_deps",
)

RANKING_WITH_STORED_VALUATION = FOUR_FACTOR_RANKING.replace("2012-03-08", "2012-03-30")

TWO_FACTOR_RANKING = f"""
    SELECT ticker_symbol, norm_rank FROM ({_two_factor_ranking_sql("eod_date > '2011-01-01'")})"""

REPUBLISHED_RANKING = TWO_FACTOR_RANKING.replace("2011-01-01", "2011-07-01")

BEST_ROW_PER_TICKER = f"""
    SELECT * FROM ({FOUR_FACTOR_RANKING})
    QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY norm_rank) = 1"""

RANKING_LEADERBOARD = f"""
    SELECT (row_number() OVER (ORDER BY norm_rank, ticker_symbol))::INT AS place, *
    FROM ({BEST_ROW_PER_TICKER}) QUALIFY place <= 100"""

RANKING_RELEASE = " UNION ALL ".join(
    f"""(
        WITH eod_prices AS (FROM main.eod_prices WHERE {load_filter})
        SELECT '{snapshot}' AS reading, ranking.*, n_rows AS n_return_rows, sharpe_ratio,
               score AS price_to_deps
        FROM ({FOUR_FACTOR_RANKING}) ranking JOIN ({RETURN_SCORES}) USING (ticker_symbol)
        JOIN ({FACTOR_RANKS}) ON factor = 'price_to_deps' AND idx = price_to_deps_rank)"""
    for snapshot, load_filter in {
        "after_stop": "loaded_at < '2012-04-01'",
        "after_rerun": "true",
    }.items()
)

LEADERBOARD_WORST_DAYS = f"""
    WITH changes AS MATERIALIZED (FROM ({QUOTE_RETURNS}) WHERE growth IS NOT NULL),
    worst AS (
        SELECT place, ticker_symbol, count(*) OVER (PARTITION BY place) AS n_returns,
               eod_date AS worst_date, growth AS worst_return
        FROM ({RANKING_LEADERBOARD}) JOIN changes USING (ticker_symbol)
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY growth, idx) = 1),
    peers AS (
        SELECT ticker_symbol AS peer, eod_date, arg_min(growth, idx) AS change
        FROM changes GROUP BY ALL)
    SELECT worst.*, count(peer) AS n_peers, count(*) FILTER (change < worst_return) AS n_worse,
           median(change) AS peer_median
    FROM worst LEFT JOIN peers ON eod_date = worst_date AND peer <> ticker_symbol GROUP BY ALL"""

RANK_PARETO_FRONTS = f"""
    WITH RECURSIVE tickers AS MATERIALIZED ({BEST_ROW_PER_TICKER}),
    chains AS (
        SELECT *, 1 AS length FROM tickers
        UNION
        SELECT b.*, length + 1 FROM chains a JOIN tickers b
        ON a.sharpe_ratio_rank < b.sharpe_ratio_rank AND a.sharpe_revg_rank < b.sharpe_revg_rank
           AND a.sharpe_fcfg_rank < b.sharpe_fcfg_rank
           AND a.price_to_deps_rank < b.price_to_deps_rank
        WHERE length <= 5)
    SELECT ticker_symbol, max(length) AS front, norm_rank
    FROM chains GROUP BY ticker_symbol, norm_rank HAVING front <= 5"""

RANKING_EXCLUSIONS = f"""
    WITH fiscal AS MATERIALIZED ({FISCAL_SCORES}),
    missing AS (
        (SELECT ticker_symbol FROM eod_prices UNION SELECT ticker_symbol FROM fiscal_revenue
         UNION SELECT ticker_symbol FROM fiscal_fcf UNION SELECT ticker_symbol FROM fiscal_eps)
        EXCEPT SELECT ticker_symbol FROM ({FOUR_FACTOR_RANKING}))
    SELECT ticker_symbol,
           CASE WHEN sharpe_ratio IS NULL THEN 'no_return_score'
                WHEN round(sharpe_ratio, 9) <= 0 THEN 'return_not_positive'
                WHEN revenue.score IS NULL THEN 'no_revenue_score'
                WHEN round(revenue.score, 9) <= 0 THEN 'revenue_not_positive'
                WHEN cash.n_rows IS NULL THEN 'short_cash_flow'
                WHEN ticker_symbol IN (
                    SELECT ticker_symbol FROM eod_prices WHERE eod_date = '2012-03-08')
                THEN 'no_earnings' ELSE 'no_price' END AS reason
    FROM missing LEFT JOIN ({RETURN_SCORES}) USING (ticker_symbol)
    LEFT JOIN (FROM fiscal WHERE measure = 'revenue') revenue USING (ticker_symbol)
    LEFT JOIN (FROM fiscal WHERE measure = 'free_cash_flow') cash USING (ticker_symbol)
    WHERE ticker_symbol IS NOT NULL"""

FACTOR_RANK_CORRELATION = f"""
    WITH best AS MATERIALIZED (
        SELECT factor, ticker_symbol, min(idx) AS idx FROM ({FACTOR_RANKS}) GROUP BY ALL),
    names AS (SELECT unnest({["return", "price_to_deps", *_MEASURES]}) AS name),
    pairs AS (
        SELECT a.name AS factor_a, b.name AS factor_b FROM names a JOIN names b ON a.name < b.name),
    shared AS (
        SELECT a.factor AS factor_a, b.factor AS factor_b,
               row_number() OVER (PARTITION BY a.factor, b.factor ORDER BY a.idx) AS x,
               row_number() OVER (PARTITION BY a.factor, b.factor ORDER BY b.idx) AS y
        FROM best a JOIN best b USING (ticker_symbol))
    SELECT factor_a, factor_b, count(x) AS n_tickers,
           CASE WHEN count(x) > 1 THEN corr(x, y) END AS rank_correlation
    FROM pairs LEFT JOIN shared USING (factor_a, factor_b) GROUP BY factor_a, factor_b"""

RANKING_HISTORY = """
    WITH months AS MATERIALIZED ({})
    SELECT a.*, b.norm_rank AS previous_norm_rank FROM months a LEFT JOIN months b
    ON a.ticker_symbol = b.ticker_symbol AND a.as_of = last_day(b.as_of + 1)""".format(
    " UNION ALL ".join(
        "SELECT last_day(DATE '{}-01') AS as_of, * FROM ({})".format(
            month,
            _two_factor_ranking_sql(
                f"eod_date > '2011-01-01' AND eod_date <= last_day(DATE '{month}-01')",
                f"period <= '{month}'",
            ),
        )
        for month in _MONTHS
    )
)

CURRENT_QUOTES = """
    SELECT * FROM (
        SELECT * REPLACE (CASE WHEN isfinite(close) THEN close END AS close,
                          CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close)
        FROM eod_prices WHERE ticker_symbol IS NOT NULL AND eod_date IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY ticker_symbol, eod_date
        ORDER BY loaded_at DESC, adj_close DESC NULLS LAST, close DESC NULLS LAST) = 1"""

_QUINTILES = f"""
    SELECT as_of, ticker_symbol, (5 * (p - 1) // n + 1)::INT AS quintile
    FROM (
        SELECT as_of, ticker_symbol, count(*) OVER (PARTITION BY as_of) AS n,
               row_number() OVER (PARTITION BY as_of ORDER BY norm_rank, ticker_symbol) AS p
        FROM ({RANKING_HISTORY}))"""

RANKING_TRANSITIONS = f"""
    WITH fifths AS MATERIALIZED ({_QUINTILES})
    SELECT a.quintile, b.quintile AS next_quintile, count(*) AS n_moves,
           count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS share
    FROM fifths a LEFT JOIN fifths b
    ON a.ticker_symbol = b.ticker_symbol AND b.as_of = last_day(a.as_of + 1)
    WHERE a.as_of <= '2012-03-31' GROUP BY a.quintile, b.quintile"""

RANKING_BACKTEST = f"""
    WITH month_prices AS MATERIALIZED (
        SELECT ticker_symbol, last_day(eod_date) AS as_of, arg_max(adj_close, eod_date) AS price
        FROM ({CURRENT_QUOTES}) WHERE adj_close > 0 GROUP BY ALL),
    forward AS (
        SELECT a.ticker_symbol, a.as_of, b.price / a.price - 1 AS gain
        FROM month_prices a JOIN month_prices b
        ON a.ticker_symbol = b.ticker_symbol AND b.as_of = last_day(a.as_of + 1))
    SELECT as_of, quintile, count(*) AS n_tickers, count(gain) AS n_priced,
           avg(gain) AS avg_forward_return
    FROM ({_QUINTILES}) LEFT JOIN forward USING (as_of, ticker_symbol)
    WHERE as_of <= '2012-03-31' GROUP BY ALL"""

REVENUE_TREND_FORECAST = """
    SELECT ticker_symbol, count(*) AS n_points, exp(regr_slope(y, x)) AS yearly_factor,
           max(x) + 1 AS forecast_year,
           exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS forecast_revenue
    FROM (
        SELECT ticker_symbol, period[1:4]::INT AS x, ln(revenue) AS y FROM fiscal_revenue
        WHERE ticker_symbol IS NOT NULL AND isfinite(revenue) AND revenue > 0
              AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}'))
    GROUP BY ticker_symbol HAVING count(DISTINCT x) >= 3"""


def _cleaned_fiscal_cte(value_col: str, table: str) -> str:
    return f"""
        cleaned_{table} AS (
            SELECT ticker_symbol, period, max({value_col}) AS {value_col} FROM {table}
            WHERE isfinite({value_col}) AND regexp_full_match(period, '[0-9]{{4}}-[0-9]{{2}}|TTM')
            GROUP BY ALL)"""


_RANKS = f"""
    SELECT ticker_symbol, row_number() OVER (ORDER BY norm_rank, ticker_symbol) AS place
    FROM ({BEST_ROW_PER_TICKER})"""
_CLEANED_RANKS = _RANKS.replace("eod_prices", "cleaned").replace(
    "fiscal_", "cleaned_fiscal_"
)

RANKING_CLEANUP_EFFECT = f"""
    WITH cleaned AS MATERIALIZED (
        SELECT *, lag(adj_close) OVER by_day AS earlier, lead(adj_close) OVER by_day AS later
        FROM ({CURRENT_QUOTES}) WHERE close > 0 AND adj_close > 0
        WINDOW by_day AS (PARTITION BY ticker_symbol ORDER BY eod_date)
        QUALIFY ((adj_close >= 3 * earlier AND adj_close >= 3 * later)
                 OR (3 * adj_close <= earlier AND 3 * adj_close <= later)) IS NOT TRUE),
    {",".join(_cleaned_fiscal_cte(*measure) for measure in _MEASURES.items())}
    SELECT ticker_symbol,
           CASE WHEN a.place IS NULL THEN 'entered' WHEN b.place IS NULL THEN 'left'
                WHEN a.place > b.place THEN 'rose' WHEN a.place < b.place THEN 'fell'
                ELSE 'unchanged' END AS change_kind,
           a.place AS old_place, b.place AS new_place, a.place - b.place AS places_gained
    FROM ({_RANKS}) a FULL JOIN ({_CLEANED_RANKS}) b USING (ticker_symbol)"""
