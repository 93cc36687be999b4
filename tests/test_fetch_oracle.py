"""The payload and schedule jobs against DuckDB statements of their results."""

import pytest

from crossmark.plans import fetch_jobs as FJ
from crossmark.plans import fetch_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("skipped_tickers", FJ.skipped_tickers, Q.SKIPPED_TICKERS_SQL),
    ("payload_bars", FJ.payload_bars, Q.PAYLOAD_BARS_SQL),
    ("clean_bars", FJ.clean_bars, Q.CLEAN_BARS_SQL),
    ("partial_bars", FJ.partial_bars, Q.PARTIAL_BARS_SQL),
    ("fetch_coverage", FJ.fetch_coverage, Q.FETCH_COVERAGE_SQL),
    ("run_stamp", FJ.run_stamp, Q.RUN_STAMP_SQL),
    ("run_attempts", FJ.run_attempts, Q.RUN_ATTEMPTS_SQL),
    ("run_summary", FJ.run_summary, Q.RUN_SUMMARY_SQL),
    ("history_signals", FJ.history_signals, Q.HISTORY_SIGNALS_SQL),
    ("history_latest", FJ.history_latest, Q.HISTORY_LATEST_SQL),
    ("fit_metrics_by_run", FJ.fit_metrics_by_run, Q.FIT_METRICS_BY_RUN_SQL),
    ("status_flips_between_runs", FJ.status_flips_between_runs, Q.STATUS_FLIPS_SQL),
    ("bar_revisions", FJ.bar_revisions, Q.BAR_REVISIONS_SQL),
    ("payload_duplicate_bars", FJ.payload_duplicate_bars, Q.PAYLOAD_DUPLICATE_BARS_SQL),
    ("payload_quality_by_run", FJ.payload_quality_by_run, Q.PAYLOAD_QUALITY_BY_RUN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base, sql))
