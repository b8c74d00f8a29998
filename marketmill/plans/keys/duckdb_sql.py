"""DuckDB reference queries for the key jobs, used to independently verify the Spark results."""

_BATCH_STEPS_CTE = """
    WITH RECURSIVE batches AS (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step, count(*) AS n_rows,
               coalesce(sum(i), 0) AS total, list(name) AS names,
               CASE WHEN count(name) < count(*) THEN 'null_key'
                    WHEN max(length(name)) > 10 THEN 'too_long'
                    WHEN count(DISTINCT name) < count(*) THEN 'repeated_key' END AS fault
        FROM key_inserts GROUP BY batch_no),
    steps (step, status, loaded) AS (
        SELECT 0::BIGINT, '', []::VARCHAR[]
        UNION ALL
        SELECT b.step,
               coalesce(fault, if(list_has_any(loaded, names), 'existing_key', 'committed')),
               if(fault IS NULL AND NOT list_has_any(loaded, names), loaded || names, loaded)
        FROM steps s JOIN batches b ON b.step = s.step + 1)"""

KEYED_TABLE_LOAD = f"""{_BATCH_STEPS_CTE}
    SELECT batch_no, status, n_rows,
           (sum(if(status = 'committed', n_rows, 0)) OVER (ORDER BY step))::BIGINT AS table_rows,
           (sum(if(status = 'committed', total, 0)) OVER (ORDER BY step))::BIGINT AS table_sum
    FROM batches JOIN steps USING (step)"""

KEYED_LOOKUP = f"""{_BATCH_STEPS_CTE}
    SELECT request_id, name, insert_id IS NOT NULL AS is_found, i
    FROM key_lookups LEFT JOIN (
        FROM key_inserts WHERE batch_no IN (
            SELECT batch_no FROM batches JOIN steps USING (step) WHERE status = 'committed'))
    USING (name)"""

SERIES_CONSTRAINT_VIOLATIONS = """
    WITH series (source_table, ticker_symbol, time_label) AS (
        SELECT 'eod_prices', ticker_symbol, eod_date::VARCHAR FROM eod_prices
        UNION ALL SELECT 'fiscal_revenue', ticker_symbol, period FROM fiscal_revenue
        UNION ALL SELECT 'fiscal_fcf', ticker_symbol, period FROM fiscal_fcf
        UNION ALL SELECT 'fiscal_eps', ticker_symbol, period FROM fiscal_eps
        UNION ALL SELECT 'fiscal_net_margin', ticker_symbol, period FROM fiscal_net_margin),
    keys AS (
        SELECT *, count(*) AS n_rows, ticker_symbol IS NULL OR time_label IS NULL AS has_null
        FROM series GROUP BY source_table, ticker_symbol, time_label)
    SELECT source_table, violation, ticker_symbol, time_label, n_rows FROM (
        SELECT *, 'null_key' AS violation FROM keys WHERE has_null
        UNION ALL SELECT *, 'repeated_key' FROM keys WHERE NOT has_null AND n_rows > 1
        UNION ALL SELECT *, 'ticker_too_long' FROM keys WHERE length(ticker_symbol) > 10
        UNION ALL SELECT *, 'period_too_long' FROM keys WHERE length(time_label) > 16)"""
