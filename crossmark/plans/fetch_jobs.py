"""Jobs over the fetched quote payloads and the job schedule.

These rebuild the hourly job: each run's payloads become labelled 30-minute
bars and a run-stamped CSV snapshot, with quality reports, the history of all
runs and the reconciliation of vendor revisions on top. Runs are processed
together: a run is a series key next to the ticker, so all runs share one
shuffle instead of one Spark job per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossmark.functions import run_stamp as stamp_of
from crossmark.functions import utc_wall
from crossmark.operators import history as H
from crossmark.operators import reports as R
from crossmark.operators import signals as S
from crossmark.schemas import SIGNAL_COLUMNS, SNAPSHOT_SCHEMA
from crossmark.session import fresh_dir, path_exists
from crossmark.sources import payloads as P
from crossmark.sources import quote_source as QS
from crossmark.sources import snapshots as SN
from crossmark.sources import tables

#: Order of rows inside a run's series: bar time, then fetch order, then position.
RUN_ORDER = ("datetime", "fetched_at", "payload_id", "pos")


def classified(spark: SparkSession, base: str) -> DataFrame:
    """The payload table with its parse outcome (see :func:`payloads.classify`)."""
    return P.classify(tables.quote_payloads(spark, base))


def skipped_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Every payload that yields no bar, with the reason and a masked error."""
    return P.skipped(classified(spark, base))


def payload_bars(spark: SparkSession, base: str) -> DataFrame:
    """One bar row per element of every good payload's bar array."""
    return P.flatten(classified(spark, base))


def clean_bars(spark: SparkSession, base: str) -> DataFrame:
    """Payload bars with a finite close."""
    return P.clean(payload_bars(spark, base))


def partial_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars reported while still forming."""
    return P.partial(payload_bars(spark, base))


def payload_duplicate_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bar times repeated inside one payload."""
    return P.duplicates(payload_bars(spark, base))


def payload_quality_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Per-run failures by reason, bars, unusable closes and repeats."""
    return P.quality_by_run(classified(spark, base))


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per run, which bar fields were sent, left out or null."""
    return P.schema_drift(classified(spark, base))


def fetch_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, fetches that worked or failed, and the last good one."""
    return P.coverage(classified(spark, base))


def bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Bar versions that changed from the previous fetch of the same bar."""
    return H.revisions(H.payload_versions(clean_bars(spark, base)))


def history_bars(spark: SparkSession, base: str) -> DataFrame:
    """The newest fetched version of every bar, with its ``payload_id``."""
    return H.newest_bars(clean_bars(spark, base))


def history_signals(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """One continuous labelled series per ticker from the newest version of every bar."""
    return S.label(history_bars(spark, base).drop("payload_id"), period)


def run_stamp(spark: SparkSession, base: str, zone: str = SN.DEFAULT_ZONE) -> DataFrame:
    """Each run's stamp (its start in ``zone`` local time) and alert file name."""
    stamp = stamp_of("started_at", zone)
    return tables.runs(spark, base).select(
        "run_id", "started_at", stamp.alias("stamp"), F.concat(F.lit("alerts_"), stamp, F.lit(".csv")).alias("alerts_file")
    )


def run_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Per cron slot, the run that counts (greatest attempt, start, id) and the attempts."""
    last = F.max_by("run_id", F.struct("attempt", "started_at", "run_id"))
    return (
        tables.runs(spark, base)
        .filter(F.col("scheduled_at").isNotNull())
        .groupBy("scheduled_at")
        .agg(
            last.alias("final_run_id"),
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.min("started_at").alias("first_started_at"),
        )
    )


def all_run_signals(
    spark: SparkSession, base: str, period: int = 20, min_periods: int = 1, zone: str = SN.DEFAULT_ZONE,
    prefix: str = SN.DEFAULT_PREFIX, chosen: DataFrame | None = None,
) -> DataFrame:
    """The snapshot rows of all runs, or of the ``chosen`` run ids, labelled per ``(run_id, ticker)``.

    Adds ``run_ts`` (the run's start as zone-less UTC) and ``snapshot`` (its
    folder name) from the schedule, and keeps the in-run order columns
    ``fetched_at, payload_id, pos``.
    """
    payloads = tables.quote_payloads(spark, base)
    if chosen is not None:
        payloads = payloads.join(chosen.select("run_id"), "run_id", "left_semi")
    bars = P.clean(P.flatten(P.classify(payloads)))
    labelled = S.label(bars, period, min_periods, keys=("run_id", "ticker"), order=RUN_ORDER)
    return labelled.join(named_runs(spark, base, zone, prefix), "run_id", "left")


def named_runs(
    spark: SparkSession, base: str, zone: str = SN.DEFAULT_ZONE, prefix: str = SN.DEFAULT_PREFIX
) -> DataFrame:
    """``run_id, run_ts, snapshot``: each run's start as zone-less UTC, and the name of its snapshot.

    Of runs that start in the same second all but the one with the smallest id have it in the name.
    """
    stamp = stamp_of("started_at", zone)
    later = F.lag(F.lit(1)).over(Window.partitionBy(stamp).orderBy("run_id")).isNotNull()
    own = F.when(later, F.concat(F.lit("_run"), F.col("run_id").cast("string"))).otherwise("")
    return tables.runs(spark, base).select(
        "run_id", utc_wall("started_at").alias("run_ts"), F.concat(F.lit(prefix), stamp, own).alias("snapshot")
    )


def latest_fetched_run(spark: SparkSession, base: str) -> int:
    """The run with payloads that started last (a one-value aggregate)."""
    with_payloads = tables.quote_payloads(spark, base).select("run_id").distinct()
    row = (
        tables.runs(spark, base)
        .join(with_payloads, "run_id", "left_semi")
        .agg(F.max(F.struct("started_at", "run_id")).alias("m"))
        .first()
    )
    return row["m"]["run_id"]


def run_signals(
    spark: SparkSession, base: str, run_id: int, period: int = 20, min_periods: int = 1
) -> DataFrame:
    """One run's labelled bars, in the snapshot's columns plus the in-run order."""
    bars = clean_bars(spark, base).filter(F.col("run_id") == run_id)
    return S.label(bars, period, min_periods, order=RUN_ORDER)


def payload_snapshot_run(
    spark: SparkSession,
    base: str,
    run_id: int | None = None,
    base_path: str | None = None,
    prefix: str = SN.DEFAULT_PREFIX,
    zone: str = SN.DEFAULT_ZONE,
    period: int = 20,
    min_periods: int = 1,
) -> DataFrame:
    """The whole hourly job for one run: payloads to a run-stamped CSV snapshot.

    Skipped payloads add nothing and the other tickers go on. When no payload
    of the run yields a bar, no snapshot is written and the result is empty; when
    bars exist but no close is usable, an empty snapshot is written. A table
    ``<base_path>-reports/<snapshot>`` says for each ticker how many rows it has, or why its
    payload was skipped. Returns the written snapshot.
    """
    if run_id is None:
        run_id = latest_fetched_run(spark, base)
    if base_path is None:
        base_path = fresh_dir(spark, "snapshots")
    fetched = classified(spark, base).filter(F.col("run_id") == run_id)
    name = named_runs(spark, base, zone, prefix).filter(F.col("run_id") == run_id).first()["snapshot"]
    outcomes = fetched.select("payload_id", "ticker", "reason")
    if outcomes.filter("reason IS NULL").isEmpty():
        written = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    else:
        SN.write_snapshot(run_signals(spark, base, run_id, period, min_periods), f"{base_path}/{name}")
        written = SN.read_snapshot(spark, f"{base_path}/{name}")
    counts = written.groupBy("ticker").agg(F.count("*").alias("rows_processed"))
    report = outcomes.join(counts, "ticker", "left").fillna(0, ["rows_processed"])
    report.write.mode("overwrite").parquet(f"{base_path.rstrip('/')}-reports/{name}")
    return written


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: rows the job processed and whether it wrote a snapshot.

    Computed from per-payload counts without relabelling: the job keeps every
    bar with a finite close, and writes a snapshot when any payload yields bars.
    """
    c = classified(spark, base)
    arr = F.coalesce(F.col("_bars"), F.array())
    per_payload = c.select(
        "run_id",
        F.size(arr).alias("_n"),
        F.size(F.filter(arr, lambda b: P.is_finite(b["close"]))).alias("_clean"),
    )
    per_run = per_payload.groupBy("run_id").agg(
        F.sum("_clean").cast("long").alias("rows_processed"), (F.sum("_n") > 0).alias("snapshot_written")
    )
    return (
        tables.runs(spark, base)
        .select("run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("rows_processed", F.lit(0)).cast("long").alias("rows_processed"),
            F.coalesce("snapshot_written", F.lit(False)).alias("snapshot_written"),
        )
    )


def compact_alerts_run(
    spark: SparkSession,
    base: str,
    run_id: int | None = None,
    base_path: str | None = None,
    zone: str = SN.DEFAULT_ZONE,
    period: int = 20,
) -> DataFrame:
    """Write the compact alert file of one run; returns it as it was written.

    One row per ticker: its last row in the run's signal order, NEUTRO shown as
    HOLD, the exact mean rounded half up to two decimals, and the period. The
    file is ``alerts_<stamp>.csv`` with ISO timestamps (``T`` separator).
    """
    if run_id is None:
        run_id = latest_fetched_run(spark, base)
    if base_path is None:
        base_path = fresh_dir(spark, "alerts")
    bars = clean_bars(spark, base).filter(F.col("run_id") == run_id)
    labelled = S.label(bars, period, order=RUN_ORDER, keep_exact=True)
    w = Window.partitionBy("ticker").orderBy(*[F.col(c).desc_nulls_first() for c in RUN_ORDER])
    status = F.when(F.col("status") == "NEUTRO", F.lit("HOLD")).otherwise(F.col("status"))
    alerts = (
        labelled.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(
            "ticker",
            "datetime",
            status.alias("status"),
            "close",
            S.exact_mean(2).cast("double").alias("mms"),
            F.lit(int(period)).alias("periodo_mms"),
        )
    )
    if alerts.isEmpty():
        return alerts
    stamp = tables.runs(spark, base).filter(F.col("run_id") == run_id).select(stamp_of("started_at", zone)).first()[0]
    layout = {"header": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
    file = f"{base_path}/alerts_{stamp}.csv"
    alerts.orderBy("ticker").write.mode("overwrite").options(**layout).csv(file)
    return spark.read.schema(alerts.schema).options(**layout).csv(file)


def snapshot_backfill(
    spark: SparkSession, base: str, base_path: str | None = None, period: int = 20
) -> DataFrame:
    """Write the snapshot of every run with payloads; resume by skipping written runs.

    All pending runs are labelled and written by one job, one folder per run.
    Runs whose folder already exists are skipped on restart; a rerun of a run
    replaces only its own folder. Returns all snapshot rows with ``run_id`` and
    ``run_ts``, read from the written folders (empty fields as null).
    """
    if base_path is None:
        base_path = fresh_dir(spark, "backfill")
    done = SN.written_snapshots(spark, base_path)
    with_bars = run_summary(spark, base).filter("snapshot_written")
    pending = named_runs(spark, base).join(with_bars, "run_id", "left_semi").filter(~F.col("snapshot").isin(done))
    names = [r["snapshot"] for r in pending.select("snapshot").collect()]  # one per job start
    SN.write_run_snapshots(all_run_signals(spark, base, period, chosen=pending), names, base_path)
    return backfill_rows(spark, base, base_path)


def backfill_rows(spark: SparkSession, base: str, base_path: str) -> DataFrame:
    """The written run snapshots with ``run_id`` and exact ``run_ts`` from the schedule."""
    hist = SN.read_history(spark, base_path).drop("run_ts")
    return hist.join(named_runs(spark, base), "snapshot").select("run_id", "run_ts", *SIGNAL_COLUMNS)


def snapshot_history(spark: SparkSession, base: str, base_path: str | None = None) -> DataFrame:
    """Every snapshot under ``base_path`` read back, ``run_ts`` taken from its name.

    Without a ``base_path``, the snapshots of all runs are first written to a
    fresh folder by :func:`snapshot_backfill`.
    """
    if base_path is None:
        base_path = fresh_dir(spark, "backfill")
        snapshot_backfill(spark, base, base_path)
    return SN.read_history(spark, base_path).drop("snapshot")


def history_latest(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """Each bar's newest version across runs, as the most recent run labelled it."""
    rows = all_run_signals(spark, base, period)
    cols = SIGNAL_COLUMNS + ["run_id", "run_ts"]
    return H.latest_per_key(rows, ["run_ts", "run_id", "fetched_at", "payload_id", "pos"], cols + ["fetched_at", "payload_id", "pos"]).select(*cols)


def status_flips_between_runs(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """Bars whose label changed from the previous run that held them."""
    rows = all_run_signals(spark, base, period)
    per_run = H._newest(
        rows,
        ["run_id", "ticker", "datetime"],
        ["fetched_at", "payload_id", "pos"],
        ["run_id", "ticker", "datetime", "run_ts", "mms", "status"],
    )
    return H.status_flips(per_run)


def fit_metrics_by_run(spark: SparkSession, base: str, period: int = 20) -> DataFrame:
    """MAE and RMSE of close against the average per run and ticker."""
    return R.fit_metrics(all_run_signals(spark, base, period), keys=("run_id", "ticker"))


def quote_scan(
    spark: SparkSession, base: str, path: str | None = None, retries: int = 1, wait: float = 0.0
) -> DataFrame:
    """Request every run's tickers through the ``quotes`` source, answered from the stored payloads.

    One row per run and ticker with the last answer it got and the number of
    ``tries``. The recorded answers lie under ``path``.
    """
    recorded = f"{path or fresh_dir(spark, 'quote-scan')}/recorded"
    if not path_exists(spark, f"{recorded}/_SUCCESS"):
        QS.record(tables.quote_payloads(spark, base), recorded, retries)
    QS.install(spark)
    answers = spark.read.format("quotes").options(
        recorded=recorded, interval="30m", range="5d", retries=retries, wait=wait
    ).load()
    return answers.select(F.col("request").alias("run_id"), "ticker", "tries", "http_status", "body", "error")


def fetch_to_snapshot(
    spark: SparkSession, base: str, path: str | None = None, retries: int = 1, wait: float = 0.0, period: int = 20
) -> DataFrame:
    """The hourly job from request to snapshot, for every run, with a report per run and ticker.

    Under ``path``: ``answers`` (each stored once, before it is parsed),
    ``labelled`` bars, ``snapshots`` (one folder per run that has bars) and
    ``report``. A step that has finished is not repeated after a stop.
    """
    path = path or fresh_dir(spark, "fetch-to-snapshot")

    def once(name: str, make) -> DataFrame:
        if not path_exists(spark, f"{path}/{name}/_SUCCESS"):
            make().write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    answers = once("answers", lambda: quote_scan(spark, base, fresh_dir(spark, "quote-scan"), retries, wait))
    # a run asks for a ticker once, so run and ticker name the answer
    classified_answers = P.classify(
        answers.withColumns({"payload_id": F.lit(0).cast("long"), "fetched_at": F.lit(None).cast("timestamp")})
    )
    bars = P.clean(P.flatten(classified_answers))
    labelled = once(
        "labelled",
        lambda: S.label(bars, period, keys=("run_id", "ticker"), order=("datetime", "pos")).select("run_id", *SIGNAL_COLUMNS),
    )
    outcomes = classified_answers.select("run_id", "ticker", "tries", "reason")
    done = SN.written_snapshots(spark, f"{path}/snapshots")
    pending = (
        named_runs(spark, base)
        .join(outcomes.filter("reason IS NULL"), "run_id", "left_semi")
        .filter(~F.col("snapshot").isin(done))
        .select("run_id", "snapshot")
    )
    names = [r["snapshot"] for r in pending.collect()]  # one per job start
    SN.write_run_snapshots(labelled.join(pending, "run_id"), names, f"{path}/snapshots")
    counts = labelled.groupBy("run_id", "ticker").agg(
        F.count("*").alias("rows_processed"), F.count(F.when(F.col("status").isin("BUY", "SELL"), 1)).alias("alerts")
    )
    return once(
        "report",
        lambda: outcomes.join(counts, ["run_id", "ticker"], "left").fillna(0, ["rows_processed", "alerts"]),
    )
