"""DuckDB statements of what the payload and schedule jobs return, for tests.

Views are named after the stored tables (``quote_payloads``, ``runs``). The
bar array is read with DuckDB's JSON functions, which accept bare ``NaN``.
"""

from __future__ import annotations

from crossmark.plans.market_sql import signal_rule_cte

_CLASSIFIED = r"""
classified AS (
  SELECT *,
    CASE WHEN error IS NOT NULL OR http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'request_failed'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(body, '$.historicalData'), 'NULL') <> 'ARRAY' THEN 'no_history'
         WHEN json_array_length(body, '$.historicalData') = 0 THEN 'no_history'
    END AS reason,
    regexp_replace(error, 'token=[^&\s"'']+', 'token=***', 'g') AS masked_error
  FROM quote_payloads
)"""

_NUM = "CASE WHEN json_type(el, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.{f}') AS DOUBLE) END"

_ELEMENTS = f"""
elements AS (
  SELECT payload_id, run_id, ticker, fetched_at, pos,
         json_extract(body, '$.historicalData[' || pos || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.historicalData') AS BIGINT))) AS pos
        FROM classified WHERE reason IS NULL)
),
payload_bars AS (
  SELECT payload_id, run_id, ticker, fetched_at, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(el, '$.date') IN ('BIGINT', 'UBIGINT')
              THEN make_timestamp(CAST(json_extract(el, '$.date') AS BIGINT) * 1000000) END AS datetime,
         {_NUM.format(f="open")} AS open, {_NUM.format(f="high")} AS high,
         {_NUM.format(f="low")} AS low, {_NUM.format(f="close")} AS close,
         CAST({_NUM.format(f="volume")} AS BIGINT) AS volume
  FROM elements
),
clean_bars AS (
  SELECT * FROM payload_bars WHERE close IS NOT NULL AND isfinite(close)
)"""

_RUN_SIGNALS = (
    _ELEMENTS
    + ","
    + signal_rule_cte(
        "clean_bars", "run_sig", keys="run_id, ticker", order="datetime NULLS LAST, fetched_at, payload_id, pos"
    )
    + """,
run_rows AS (
  SELECT s.*, timezone('UTC', r.started_at) AS run_ts FROM run_sig s LEFT JOIN runs r USING (run_id)
)"""
)

_BAR = "ticker, datetime, open, high, low, close, volume"

SKIPPED_TICKERS_SQL = (
    "WITH"
    + _CLASSIFIED
    + "\nSELECT payload_id, run_id, ticker, reason, masked_error AS error FROM classified WHERE reason IS NOT NULL"
)

PAYLOAD_BARS_SQL = "WITH" + _CLASSIFIED + "," + _ELEMENTS + "\nSELECT * FROM payload_bars"

CLEAN_BARS_SQL = "WITH" + _CLASSIFIED + "," + _ELEMENTS + "\nSELECT * FROM clean_bars"

PARTIAL_BARS_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + """
SELECT payload_id, pos, ticker, datetime, fetched_at, close, volume FROM payload_bars
WHERE datetime IS NOT NULL AND datetime + INTERVAL 30 MINUTE > timezone('UTC', fetched_at)"""
)

FETCH_COVERAGE_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT ticker, count(*) AS fetches, count(*) FILTER (reason IS NULL) AS ok,
       count(*) FILTER (reason IS NOT NULL) AS failed, max(fetched_at) FILTER (reason IS NULL) AS last_ok_fetched_at
FROM classified GROUP BY ticker"""
)

RUN_STAMP_SQL = """
SELECT run_id, started_at, strftime(timezone('America/Sao_Paulo', started_at), '%Y-%m-%d_%H-%M-%S') AS stamp,
       'alerts_' || strftime(timezone('America/Sao_Paulo', started_at), '%Y-%m-%d_%H-%M-%S') || '.csv' AS alerts_file
FROM runs"""

RUN_ATTEMPTS_SQL = """
SELECT scheduled_at, arg_max(run_id, (attempt, started_at, run_id)) AS final_run_id,
       CAST(count(*) AS INTEGER) AS attempts, min(started_at) AS first_started_at
FROM runs WHERE scheduled_at IS NOT NULL GROUP BY scheduled_at"""

RUN_SUMMARY_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + """,
per_run AS (SELECT run_id, count(*) AS n_bars, count(*) FILTER (close IS NOT NULL AND isfinite(close)) AS n_clean
            FROM payload_bars GROUP BY run_id)
SELECT r.run_id, coalesce(p.n_clean, 0) AS rows_processed, coalesce(p.n_bars, 0) > 0 AS snapshot_written
FROM runs r LEFT JOIN per_run p USING (run_id)"""
)

_HISTORY = (
    """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, datetime ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
    FROM clean_bars WHERE datetime IS NOT NULL) WHERE rn = 1
),"""
    + signal_rule_cte("newest")
)

HISTORY_SIGNALS_SQL = "WITH" + _CLASSIFIED + "," + _ELEMENTS + "," + _HISTORY + f"\nSELECT {_BAR}, mms, status FROM signals"

DASHBOARD_OVERVIEW_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + ","
    + _HISTORY
    + """
SELECT ticker, count(*) AS bars, max(datetime) AS datetime, arg_max(close, datetime) AS close, arg_max(mms, datetime) AS mms,
       replace(arg_max(status, datetime), 'NEUTRO', 'HOLD') AS status,
       arg_max(status, datetime) FILTER (status IN ('BUY', 'SELL')) AS alert,
       max(datetime) FILTER (status IN ('BUY', 'SELL')) AS alert_datetime,
       avg(abs(close - mms)) AS mae, sqrt(avg((close - mms) * (close - mms))) AS rmse
FROM signals GROUP BY ticker"""
)

ALERT_CONFIRMATION_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _RUN_SIGNALS
    + ","
    + _HISTORY
    + """
SELECT r.run_id, r.ticker, r.datetime, r.status, r.close,
       r.datetime + INTERVAL 30 MINUTE > timezone('UTC', r.fetched_at) AS forming,
       replace(s.status, 'NEUTRO', 'HOLD') AS final_status, s.close AS final_close,
       replace(s.status, 'NEUTRO', 'HOLD') = r.status AS held
FROM run_sig r LEFT JOIN signals s USING (ticker, datetime) WHERE r.is_last AND r.status IN ('BUY', 'SELL')"""
)

HISTORY_LATEST_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _RUN_SIGNALS
    + f"""
SELECT {_BAR}, mms, status, run_id, run_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, datetime
                               ORDER BY run_ts DESC, run_id DESC, fetched_at DESC, payload_id DESC, pos DESC) AS rn
  FROM run_rows) WHERE rn = 1"""
)

FIT_METRICS_BY_RUN_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _RUN_SIGNALS
    + """
SELECT run_id, ticker, count(*) AS n, avg(abs(close - mms)) AS mae, sqrt(avg((close - mms) * (close - mms))) AS rmse
FROM run_rows GROUP BY run_id, ticker"""
)

STATUS_FLIPS_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _RUN_SIGNALS
    + """,
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, ticker, datetime
                                 ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
    FROM run_rows) WHERE rn = 1
),
lagged AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(status) OVER w AS prev_status, lag(mms) OVER w AS prev_mms
  FROM per_run WINDOW w AS (PARTITION BY ticker, datetime ORDER BY run_ts, run_id)
)
SELECT ticker, datetime, run_id, prev_run_id, status, prev_status, mms, prev_mms
FROM lagged WHERE prev_run_id IS NOT NULL AND status IS DISTINCT FROM prev_status"""
)

BAR_REVISIONS_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + """,
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payload_id, ticker, datetime ORDER BY pos DESC) AS rn
    FROM clean_bars WHERE datetime IS NOT NULL) WHERE rn = 1
),
lagged AS (
  SELECT *, lag(payload_id) OVER w AS prev_payload_id, lag(open) OVER w AS prev_open, lag(high) OVER w AS prev_high,
         lag(low) OVER w AS prev_low, lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume
  FROM versions WINDOW w AS (PARTITION BY ticker, datetime ORDER BY fetched_at, payload_id)
)
SELECT ticker, datetime, payload_id, prev_payload_id, fetched_at, close, prev_close, volume, prev_volume
FROM lagged
WHERE prev_payload_id IS NOT NULL AND (open IS DISTINCT FROM prev_open OR high IS DISTINCT FROM prev_high
   OR low IS DISTINCT FROM prev_low OR close IS DISTINCT FROM prev_close OR volume IS DISTINCT FROM prev_volume)"""
)

PAYLOAD_DUPLICATE_BARS_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + """
SELECT payload_id, any_value(ticker) AS ticker, datetime, CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT (open, high, low, close, volume)) = 1 AS identical
FROM payload_bars WHERE datetime IS NOT NULL GROUP BY payload_id, datetime HAVING count(*) > 1"""
)

PAYLOAD_QUALITY_BY_RUN_SQL = (
    "WITH"
    + _CLASSIFIED
    + ","
    + _ELEMENTS
    + """,
bar_figures AS (
  SELECT run_id, count(*) AS bars, count(*) FILTER (close IS NULL OR NOT isfinite(close)) AS bad_close,
         count(*) - count(DISTINCT (payload_id, datetime)) AS repeated
  FROM payload_bars GROUP BY run_id
),
reasons AS (
  SELECT run_id, count(*) AS payloads, count(*) FILTER (reason = 'request_failed') AS request_failed,
         count(*) FILTER (reason = 'not_json') AS not_json, count(*) FILTER (reason = 'no_history') AS no_history
  FROM classified GROUP BY run_id
)
SELECT r.run_id, payloads, request_failed, not_json, no_history, coalesce(bars, 0) AS bars,
       coalesce(bad_close, 0) AS bad_close, coalesce(repeated, 0) AS repeated
FROM reasons r LEFT JOIN bar_figures b USING (run_id)"""
)
