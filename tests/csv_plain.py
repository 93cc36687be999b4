"""A direct, line-by-line reading of the CSV bar-file rules, used to test the parser."""

from __future__ import annotations

import datetime as dt
import math
import re

REQUIRED = ["time", "open", "high", "low", "close", "volume"]
_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}")
_NUMBER = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def _number(v: str):
    if v in ("", "null", "-"):
        return True, None
    if v == "NaN":
        return True, math.nan
    if _NUMBER.fullmatch(v):
        return True, float(v)
    return False, None


def read_file(file_id: int, ticker: str, content: str):
    """Return (good rows, rejected rows) of one file."""
    good, bad = [], []
    header = names = None
    for no, raw in enumerate(content.split("\n"), start=1):
        text = raw[:-1] if raw.endswith("\r") else raw
        if no == 1 and text.startswith("﻿"):
            text = text[1:]
        if text.strip(" ") == "" or text.startswith("#"):
            continue
        if header is None:
            header = text
            names = [n.strip(" ").lower() for n in text.split(",")]
            continue
        if text == header:
            continue
        if any(r not in names for r in REQUIRED):
            bad.append((file_id, no, text, "bad_header"))
            continue
        fields = text.split(",")
        if len(fields) != len(names):
            bad.append((file_id, no, text, "field_count"))
            continue
        value = {r: fields[names.index(r)].strip(" ") for r in REQUIRED}
        t = value["time"]
        when = None
        if _TIME.fullmatch(t):
            try:
                when = dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                when = None
        if when is None:
            bad.append((file_id, no, text, "bad_time"))
            continue
        parsed = {r: _number(value[r]) for r in REQUIRED[1:]}
        if not all(ok for ok, _ in parsed.values()):
            bad.append((file_id, no, text, "bad_number"))
            continue
        vol = parsed["volume"][1]
        vol = None if vol is None or math.isnan(vol) else int(vol)
        good.append(
            (file_id, no, ticker, when, parsed["open"][1], parsed["high"][1], parsed["low"][1], parsed["close"][1], vol)
        )
    return good, bad
