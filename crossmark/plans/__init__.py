"""Jobs: each reads the stored tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base)`` plus keyword parameters whose defaults are
the production settings (30-minute bars, 20-bar average, five-day lookback).
"""
