"""DuckDB reference queries that independently verify the streaming jobs' final results."""

from marketmill.plans.keys.duckdb_sql import KEYED_LOOKUP
from marketmill.plans.ranking.duckdb_sql import return_scores_sql

SCORES_SINCE_START = f"""
    SELECT ticker_symbol, n_returns, avg_return, sharpe_skip_nulls AS sharpe_ratio
    FROM ({return_scores_sql("eod_date > '2011-01-01'")})"""

LIVE_VALUATION = """
    SELECT *, CASE WHEN diluted_eps > 0 THEN close / diluted_eps END AS price_to_deps
    FROM (
        SELECT ticker_symbol, eod_date, close FROM eod_prices
        WHERE ticker_symbol IS NOT NULL AND eod_date IS NOT NULL AND isfinite(close)
        QUALIFY row_number() OVER (
            PARTITION BY ticker_symbol ORDER BY eod_date DESC, loaded_at DESC, close DESC) = 1)
    LEFT JOIN (
        SELECT ticker_symbol, max(diluted_eps) AS diluted_eps FROM fiscal_eps
        WHERE period = 'TTM' AND isfinite(diluted_eps) GROUP BY ALL) USING (ticker_symbol)"""

PRICE_FEED_HEALTH = """
    SELECT eod_date, count(*) AS n_rows, count(DISTINCT ticker_symbol) AS n_tickers,
           count(*) FILTER (loaded_at::DATE > eod_date) AS n_late,
           count(*) - count(*) FILTER (isfinite(adj_close) AND adj_close > 0) AS n_unusable,
           max(loaded_at) AS last_loaded_at
    FROM eod_prices WHERE ticker_symbol IS NOT NULL AND eod_date IS NOT NULL GROUP BY eod_date"""

LOOKUP_TOTALS = f"""
    SELECT requested_at::DATE AS request_day, count(*) AS n_requests,
           count(*) FILTER (is_found) AS n_found,
           count(is_offered) FILTER (NOT is_found) AS n_refused,
           n_requests - n_found - n_refused AS n_unknown, coalesce(sum(i), 0)::BIGINT AS value_sum
    FROM ({KEYED_LOOKUP})
    LEFT JOIN (SELECT DISTINCT name, true AS is_offered FROM key_inserts) USING (name)
    JOIN key_lookups USING (request_id) GROUP BY request_day"""
