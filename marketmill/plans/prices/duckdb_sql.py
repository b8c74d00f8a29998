"""DuckDB reference queries for the price jobs, used to independently verify the Spark results."""

from marketmill.plans.ranking.duckdb_sql import (
    CURRENT_QUOTES,
    QUOTE_RETURNS,
    RETURN_SCORES,
    return_scores_sql,
)

_FROM_NON_NULL_KEYS = (
    "FROM eod_prices WHERE ticker_symbol IS NOT NULL AND eod_date IS NOT NULL"
)
_BY_DAY_WINDOW = "WINDOW by_day AS (PARTITION BY ticker_symbol ORDER BY eod_date)"

DAILY_RETURNS = f"""
    SELECT idx, eod_date, ticker_symbol, amount AS adj_close, growth AS day_change
    FROM ({QUOTE_RETURNS})"""

RETURNS_PER_DAY = f"""
    SELECT ticker_symbol, eod_date, adj_close / lag(adj_close) OVER by_day - 1 AS day_change
    FROM ({CURRENT_QUOTES}) WHERE adj_close > 0 {_BY_DAY_WINDOW} QUALIFY day_change IS NOT NULL"""

ROLLING_RETURN_SCORES = f"""
    SELECT d.ticker_symbol, d.eod_date, count(growth) AS n_returns,
           CASE WHEN n_returns >= 20 THEN avg(growth) END AS avg_return,
           CASE WHEN stddev_pop(growth) >= 1e-12 THEN avg_return / stddev_pop(growth) END
           AS sharpe_ratio
    FROM (SELECT DISTINCT ticker_symbol, eod_date {_FROM_NON_NULL_KEYS}) d LEFT JOIN ({QUOTE_RETURNS}) r
    ON r.ticker_symbol = d.ticker_symbol AND r.eod_date BETWEEN d.eod_date - 89 AND d.eod_date
    GROUP BY d.ticker_symbol, d.eod_date"""

MONTHLY_RETURNS = f"""
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY ticker_symbol ORDER BY month_start) - 1
           AS month_change
    FROM (
        SELECT ticker_symbol, date_trunc('month', eod_date)::DATE AS month_start,
               count(*)::INT AS n_days, max(eod_date) AS last_date,
               arg_max(q.adj_close, eod_date) AS adj_close
        FROM ({CURRENT_QUOTES}) q WHERE q.adj_close > 0 GROUP BY ALL)"""

PRICE_TO_EARNINGS_HISTORY = f"""
    WITH quotes AS (
        SELECT ticker_symbol, eod_date, CASE WHEN isfinite(close) THEN close END AS close,
               strftime(eod_date, '%Y-%m') AS month {_FROM_NON_NULL_KEYS}),
    years AS (
        SELECT ticker_symbol, period, max(diluted_eps) AS diluted_eps FROM fiscal_eps
        WHERE isfinite(diluted_eps) AND regexp_full_match(period, '[0-9]{{4}}-[0-9]{{2}}')
        GROUP BY ALL)
    SELECT q.ticker_symbol, eod_date, close, period, diluted_eps,
           CASE WHEN diluted_eps > 0 THEN close / diluted_eps END AS price_to_deps
    FROM quotes q ASOF LEFT JOIN years y ON q.ticker_symbol = y.ticker_symbol AND month > period"""

PRICE_GAP_AUDIT = f"""
    WITH steps AS (
        SELECT ticker_symbol, lag(eod_date) OVER by_day AS before_date, eod_date AS after_date
        FROM (SELECT DISTINCT ticker_symbol, eod_date {_FROM_NON_NULL_KEYS} AND isfinite(adj_close)) {_BY_DAY_WINDOW})
    SELECT steps.*, count(*)::INT AS n_missing_days
    FROM steps JOIN (SELECT DISTINCT eod_date {_FROM_NON_NULL_KEYS})
    ON before_date < eod_date AND eod_date < after_date GROUP BY ALL"""

PRICE_ADJUSTMENT_EVENTS = f"""
    SELECT ticker_symbol, eod_date, lag(eod_date) OVER by_day AS previous_date,
           round(adj_close / close / lag(adj_close / close) OVER by_day, 9) AS factor_ratio
    FROM ({CURRENT_QUOTES}) WHERE close > 0 AND adj_close > 0 {_BY_DAY_WINDOW}
    QUALIFY factor_ratio >= 1.25 OR factor_ratio <= 0.8"""

PRICE_SPIKE_AUDIT = f"""
    SELECT ticker_symbol, eod_date, if(adj_close > price_before, 'up', 'down') AS direction,
           adj_close, price_before, price_after
    FROM (
        SELECT *, lag(adj_close) OVER by_day AS price_before,
               lead(adj_close) OVER by_day AS price_after
        FROM ({CURRENT_QUOTES}) WHERE adj_close > 0 {_BY_DAY_WINDOW})
    WHERE (adj_close >= 3 * price_before AND adj_close >= 3 * price_after)
          OR (3 * adj_close <= price_before AND 3 * adj_close <= price_after)"""

PRICE_DRAWDOWNS = f"""
    WITH days AS MATERIALIZED (FROM ({CURRENT_QUOTES}) WHERE adj_close > 0),
    falls AS (
        SELECT a.ticker_symbol, b.adj_close / a.adj_close - 1 AS drawdown, a.eod_date AS peak_date,
               b.eod_date AS trough_date, a.adj_close AS peak
        FROM days a JOIN days b ON a.ticker_symbol = b.ticker_symbol AND a.eod_date < b.eod_date
        WHERE drawdown < 0
        QUALIFY row_number() OVER (
            PARTITION BY a.ticker_symbol ORDER BY drawdown, trough_date, peak_date DESC) = 1)
    SELECT f.* EXCLUDE peak, min(eod_date) AS recovery_date FROM falls f LEFT JOIN days d
    ON d.ticker_symbol = f.ticker_symbol AND eod_date > trough_date AND adj_close >= peak
    GROUP BY ALL"""

MARKET_BETA = f"""
    SELECT ticker_symbol, count(*) AS n_returns,
           CASE WHEN var_pop(market) >= 1e-24 THEN regr_slope(day_change, market) END AS beta,
           avg(day_change) - beta * avg(market) AS alpha
    FROM (SELECT *, avg(day_change) OVER (PARTITION BY eod_date) AS market FROM ({RETURNS_PER_DAY}))
    GROUP BY ticker_symbol HAVING count(*) >= 20"""

CLUSTERED_PRICE_LAYOUT = """
    SELECT unnest(['by_ticker', 'by_date']) AS layout, * FROM (
        SELECT coalesce(strftime(eod_date, '%Y-%m'), 'unknown') AS month_label,
               count(*) AS n_rows, count(DISTINCT ticker_symbol) AS n_tickers
        FROM eod_prices GROUP BY ALL)"""

PRICE_UPSERT = CURRENT_QUOTES

INCREMENTAL_SCORE_REFRESH = f"""
    SELECT ticker_symbol, n_new_rows, earlier.sharpe_ratio AS old_sharpe_ratio,
           refreshed.avg_return, refreshed.sharpe_ratio
    FROM (SELECT ticker_symbol, count(*) AS n_new_rows {_FROM_NON_NULL_KEYS} AND loaded_at >= '2012-05-01'
          GROUP BY ALL)
    JOIN ({RETURN_SCORES}) refreshed USING (ticker_symbol)
    LEFT JOIN ({return_scores_sql("loaded_at < '2012-05-01'")}) earlier USING (ticker_symbol)"""
