"""DuckDB statements of what the trade-feed jobs return, for tests of the jobs.

Each constant is one SQL query over views named after the stored tables
(``ticks``, ``watchlist_entries``, ``quote_payloads``). Timestamps are turned
into zone-less UTC with ``timezone('UTC', ts)``. The statements are plain and
direct so that they can be read against the rules; they are not how the jobs
run.
"""

from __future__ import annotations


def _latest_ticks_cte(source: str = "ticks") -> str:
    return f"""
latest AS (
  SELECT trade_id, ticker, ts, price, size, received_at, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS versions,
           row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC,
             ticker DESC NULLS LAST, ts DESC NULLS LAST, price DESC NULLS LAST,
             size DESC NULLS LAST) AS rn
    FROM {source}) WHERE rn = 1
),
valid AS (
  SELECT * FROM latest WHERE price IS NOT NULL AND isfinite(price) AND price > 0 AND size > 0
)"""


def _bars_cte(name: str = "bars", minutes: int = 30, source: str = "valid") -> str:
    width = minutes * 60 * 1_000_000
    return f"""
{name} AS (
  SELECT ticker, make_timestamp((epoch_us(ts) // {width}) * {width}) AS datetime,
         first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, trade_id) AS close, CAST(sum(size) AS BIGINT) AS volume
  FROM {source} GROUP BY 1, 2
)"""


def signal_rule_cte(
    source: str,
    name: str = "signals",
    period: int = 20,
    min_periods: int = 1,
    keys: str = "ticker",
    order: str = "datetime",
    last_label: str = "NEUTRO",
) -> str:
    """CTEs ``<name>_framed`` and ``<name>`` applying the crossover rule to ``source``."""
    return f"""
{name}_framed AS (
  SELECT *, sum(CAST(close AS DECIMAL(18,6))) OVER f AS s, count(close) OVER f AS n,
         lead(1) OVER w IS NULL AS is_last
  FROM {source} WHERE close IS NOT NULL AND isfinite(close)
  WINDOW f AS (PARTITION BY {keys} ORDER BY {order} ROWS {period - 1} PRECEDING),
         w AS (PARTITION BY {keys} ORDER BY {order})
),
{name}_sided AS (
  SELECT *, CASE WHEN n >= {min_periods} THEN CAST(s AS DOUBLE) / n END AS mms,
         CASE WHEN n >= {min_periods} THEN sign(CAST(close AS DECIMAL(18,6)) * n - s) END AS side
  FROM {name}_framed
),
{name} AS (
  SELECT *, CASE WHEN side > 0 AND lag(side) OVER w <= 0 THEN 'BUY'
                 WHEN side < 0 AND lag(side) OVER w >= 0 THEN 'SELL'
                 WHEN is_last THEN '{last_label}' ELSE 'HOLD' END AS status
  FROM {name}_sided WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
)"""


_BAR_COLS = "ticker, datetime, open, high, low, close, volume"
_SIG_COLS = _BAR_COLS + ", mms, status"
_SIGNALS_WITH = "WITH" + _latest_ticks_cte() + "," + _bars_cte() + "," + signal_rule_cte("bars")

TICK_DEDUP_SQL = "WITH" + _latest_ticks_cte() + "\nSELECT * FROM latest"

TICK_QUARANTINE_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + """
SELECT trade_id, ticker, ts, price, size,
       CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' ELSE 'bad_size' END AS reason
FROM latest
WHERE NOT (price IS NOT NULL AND isfinite(price) AND price > 0 AND size IS NOT NULL AND size > 0)"""
)

OHLCV_BARS_SQL = "WITH" + _latest_ticks_cte() + "," + _bars_cte() + f"\nSELECT {_BAR_COLS} FROM bars"

MULTI_INTERVAL_BARS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte("b30", 30)
    + ","
    + _bars_cte("b60", 60)
    + ","
    + _bars_cte("b1440", 1440)
    + f"""
SELECT 30 AS interval_minutes, {_BAR_COLS} FROM b30
UNION ALL SELECT 60, {_BAR_COLS} FROM b60
UNION ALL SELECT 1440, {_BAR_COLS} FROM b1440"""
)

SIGNALS_SQL = _SIGNALS_WITH + f"\nSELECT {_SIG_COLS} FROM signals"

SMA_SQL = _SIGNALS_WITH + "\nSELECT ticker, datetime, close, mms FROM signals"

SMA_FULL_WINDOW_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte()
    + ","
    + signal_rule_cte("bars", min_periods=20)
    + "\nSELECT ticker, datetime, close, mms, status FROM signals"
)

CROSSOVERS_SQL = _SIGNALS_WITH + "\nSELECT ticker, datetime, close, mms, status FROM signals WHERE status IN ('BUY', 'SELL')"

TREND_SQL = SMA_SQL

FIT_METRICS_SQL = (
    _SIGNALS_WITH
    + """
SELECT ticker, count(*) AS n, avg(abs(close - mms)) AS mae, sqrt(avg((close - mms) * (close - mms))) AS rmse
FROM signals GROUP BY ticker"""
)

SIGNAL_COUNTS_SQL = (
    _SIGNALS_WITH
    + """
SELECT ticker, count(*) AS bars, count(*) FILTER (status = 'BUY') AS buy, count(*) FILTER (status = 'SELL') AS sell,
       count(*) FILTER (status = 'HOLD') AS hold, count(*) FILTER (status = 'NEUTRO') AS neutro
FROM signals GROUP BY ticker"""
)

DAILY_SIGNAL_COUNTS_SQL = (
    _SIGNALS_WITH
    + """
SELECT ticker, CAST(datetime AS DATE) AS day, count(*) AS bars, count(*) FILTER (status = 'BUY') AS buy,
       count(*) FILTER (status = 'SELL') AS sell
FROM signals GROUP BY 1, 2"""
)

RECENT_ALERTS_SQL = (
    _SIGNALS_WITH
    + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, datetime, status, close, mms FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC) AS rank
  FROM signals WHERE status IN ('BUY', 'SELL')) WHERE rank <= 5"""
)

LATEST_ALERTS_SQL = (
    _SIGNALS_WITH
    + """
SELECT ticker, datetime, CASE WHEN status = 'NEUTRO' THEN 'HOLD' ELSE status END AS status, close,
       CAST(floor((CAST(s * 1000000 AS HUGEINT) * 2 + n * 10000) / (2 * n * 10000)) AS DOUBLE) / 100.0 AS mms,
       20 AS periodo_mms
FROM signals WHERE is_last"""
)

DAILY_SIGNALS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte("bars", 1440)
    + ","
    + signal_rule_cte("bars")
    + f"\nSELECT {_SIG_COLS} FROM signals"
)

LOOKBACK_SIGNALS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte("all_bars")
    + """,
bars AS (SELECT * FROM all_bars
         WHERE datetime >= TIMESTAMP '2026-03-15 00:00:00' AND datetime < TIMESTAMP '2026-03-20 00:00:00'),"""
    + signal_rule_cte("bars")
    + f"\nSELECT {_SIG_COLS} FROM signals"
)

LOOKBACK_WARMUP_DIFF_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte("bars")
    + """,
cut AS (SELECT * FROM bars
        WHERE datetime >= TIMESTAMP '2026-03-15 00:00:00' AND datetime < TIMESTAMP '2026-03-20 00:00:00'),"""
    + signal_rule_cte("bars", "full_sig")
    + ","
    + signal_rule_cte("cut", "cut_sig")
    + """
SELECT c.ticker, c.datetime, c.mms AS mms_lookback, f.mms AS mms_full, c.status AS status_lookback,
       f.status AS status_full
FROM cut_sig c JOIN full_sig f USING (ticker, datetime)
WHERE c.status <> f.status OR c.s * f.n <> f.s * c.n"""
)

MULTI_PERIOD_SIGNALS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte()
    + ","
    + signal_rule_cte("bars", "s10", period=10)
    + ","
    + signal_rule_cte("bars", "s20", period=20)
    + ","
    + signal_rule_cte("bars", "s50", period=50)
    + """
SELECT 10 AS period, ticker, datetime, close, mms, status FROM s10
UNION ALL SELECT 20, ticker, datetime, close, mms, status FROM s20
UNION ALL SELECT 50, ticker, datetime, close, mms, status FROM s50"""
)

BAR_GAPS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte()
    + """
SELECT ticker, datetime AS from_datetime, nxt AS to_datetime,
       CAST(date_diff('minute', datetime, nxt) // 30 - 1 AS INTEGER) AS missing
FROM (SELECT ticker, datetime, lead(datetime) OVER (PARTITION BY ticker ORDER BY datetime) AS nxt FROM bars)
WHERE nxt IS NOT NULL AND CAST(datetime AS DATE) = CAST(nxt AS DATE) AND date_diff('minute', datetime, nxt) > 30"""
)

LATE_TICKS_SQL = """
SELECT trade_id, ticker, ts, received_at,
       make_timestamp((epoch_us(ts) // 1800000000) * 1800000000) AS bar_start,
       CAST(floor((epoch_us(received_at) - ((epoch_us(ts) // 1800000000) * 1800000000 + 1800000000)) / 1000000.0) AS BIGINT)
         AS delay_seconds
FROM (SELECT DISTINCT trade_id, ticker, ts, price, size, received_at FROM ticks)
WHERE epoch_us(received_at) >= (epoch_us(ts) // 1800000000) * 1800000000 + 1800000000 + 3600000000"""

APPROX_TRADE_COUNTS_SQL = """
SELECT ticker, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(DISTINCT trade_id) AS DOUBLE) AS trades
FROM ticks GROUP BY 1, 2"""

APPROX_HEAVY_TICKERS_SQL = """
SELECT ticker, share FROM (SELECT ticker, count(*) / sum(count(*)) OVER () AS share FROM ticks GROUP BY ticker)
WHERE share >= 0.05"""

_NORM = r"upper(regexp_replace(ticker, '^[\s\xa0]+|[\s\xa0]+$', '', 'g'))"

WATCHLIST_MEMBERS_SQL = f"""
SELECT list_name, {_NORM} AS ticker, min(added_at) AS since, CAST(count(*) AS INTEGER) AS entries
FROM watchlist_entries
WHERE added_at <= TIMESTAMPTZ '2026-03-27 23:59:59+00' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-27 23:59:59+00')
GROUP BY 1, 2"""

WATCHLIST_UNKNOWN_TICKERS_SQL = f"""
SELECT list_name, ticker, CAST(count(*) AS INTEGER) AS entries
FROM (SELECT list_name, {_NORM} AS ticker FROM watchlist_entries)
WHERE ticker NOT IN (SELECT ticker FROM ticks WHERE ticker IS NOT NULL)
  AND ticker NOT IN (SELECT ticker FROM quote_payloads WHERE ticker IS NOT NULL)
GROUP BY 1, 2"""

WATCHLIST_SIGNALS_SQL = (
    "WITH"
    + _latest_ticks_cte()
    + ","
    + _bars_cte("all_bars")
    + f""",
members AS (
  SELECT DISTINCT {_NORM} AS ticker FROM watchlist_entries
  WHERE list_name = (SELECT min(list_name) FROM watchlist_entries)
    AND added_at <= TIMESTAMPTZ '2026-03-27 23:59:59+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-27 23:59:59+00')),
bars AS (SELECT * FROM all_bars WHERE ticker IN (SELECT ticker FROM members)),"""
    + signal_rule_cte("bars")
    + f"\nSELECT {_SIG_COLS} FROM signals"
)

TICK_UPSERT_SQL = "WITH" + _latest_ticks_cte() + "\nSELECT trade_id, ticker, ts, price, size, received_at FROM latest"

#: The run at 2026-03-20 17:00 UTC on the first watchlist: trades received before then, the
#: list's members at that instant, bars of the five days before it, labelled.
WATCHLIST_SNAPSHOT_RUN_SQL = (
    """WITH
arrived AS (SELECT * FROM ticks WHERE received_at < TIMESTAMPTZ '2026-03-20 17:00:00+00'),"""
    + _latest_ticks_cte("arrived")
    + ","
    + _bars_cte("all_bars")
    + f""",
members AS (
  SELECT DISTINCT {_NORM} AS ticker FROM watchlist_entries
  WHERE list_name = (SELECT min(list_name) FROM watchlist_entries)
    AND added_at <= TIMESTAMPTZ '2026-03-20 17:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-20 17:00:00+00')),
bars AS (SELECT * FROM all_bars WHERE ticker IN (SELECT ticker FROM members)
         AND datetime >= TIMESTAMP '2026-03-15 17:00:00' AND datetime < TIMESTAMP '2026-03-20 17:00:00'),"""
    + signal_rule_cte("bars")
    + f"\nSELECT {_SIG_COLS} FROM signals"
)

DESK_ALERTS_SQL = (
    _SIGNALS_WITH
    + f""",
fired AS (SELECT *, timezone('UTC', datetime + INTERVAL 30 MINUTE) AS fired_at FROM signals WHERE status IN ('BUY', 'SELL'))
SELECT DISTINCT e.list_name, s.ticker, s.datetime, s.fired_at, s.status, s.close, s.mms
FROM fired s JOIN (SELECT list_name, {_NORM} AS ticker, added_at, removed_at FROM watchlist_entries) e
  ON e.ticker = s.ticker AND e.added_at <= s.fired_at AND (e.removed_at IS NULL OR e.removed_at > s.fired_at)"""
)

#: Looks up every ticker's latest bar at every bar time.
MARKET_BREADTH_SQL = (
    """WITH
bars AS (
  SELECT ticker, timezone('UTC', bar_start) AS datetime, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_start ORDER BY received_at DESC, delivery_id DESC) AS rn
    FROM bar_feed WHERE close IS NOT NULL AND isfinite(close)) WHERE rn = 1
),"""
    + signal_rule_cte("bars")
    + """,
times AS (SELECT datetime, count(*) FILTER (status = 'BUY') AS buys, count(*) FILTER (status = 'SELL') AS sells FROM signals GROUP BY 1),
positions AS (
  SELECT t.datetime, s.ticker, arg_max(s.side, s.datetime) AS side
  FROM times t JOIN signals s ON s.datetime <= t.datetime GROUP BY 1, 2
)
SELECT datetime, count(*) AS tickers, count(*) FILTER (side > 0) AS above, count(*) FILTER (side < 0) AS below,
       count(*) FILTER (side = 0) AS level, any_value(buys) AS buys, any_value(sells) AS sells
FROM positions JOIN times USING (datetime) GROUP BY datetime"""
)
