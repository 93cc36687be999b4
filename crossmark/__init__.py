"""crossmark: moving-average crossover signals on market price bars, built on Spark.

The package turns trade prints, vendor quote payloads or exported CSV bar files
into OHLCV bars, labels every bar with its simple moving average and a
BUY / SELL / HOLD / NEUTRO crossover status, and writes run-stamped snapshots
with reports (trend, error metrics, recent alerts, history) on top.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; nothing collects rows to the driver.
"""

__all__ = ["schemas"]
