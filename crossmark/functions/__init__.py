"""Scalar column expressions: time conversion, number checks, masking."""

from crossmark.functions.numbers import is_finite
from crossmark.functions.text import mask_tokens, normalise_ticker
from crossmark.functions.timecols import (
    bucket_start,
    epoch_ntz,
    epoch_seconds_to_wall,
    run_stamp,
    stamp_to_utc_wall,
    utc_instant,
    utc_wall,
    utc_wall_literal,
    wall_to_utc_instant,
)

__all__ = [
    "bucket_start",
    "epoch_ntz",
    "epoch_seconds_to_wall",
    "is_finite",
    "mask_tokens",
    "normalise_ticker",
    "run_stamp",
    "stamp_to_utc_wall",
    "utc_instant",
    "utc_wall",
    "utc_wall_literal",
    "wall_to_utc_instant",
]
