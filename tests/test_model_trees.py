"""Stored models, alarm changes, run log, flood events, restated scores and sampled PSI on small made-up rows."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from gaugewise.operators import governance as gov
from gaugewise.operators import scores as sc
from gaugewise.sources.tables import SCHEMAS

DAY = dt.date(2025, 3, 1)
NODE = pa.struct([("feature", pa.string()), ("threshold", pa.float64()), ("left", pa.int32()), ("right", pa.int32()),
                  ("gain", pa.float64()), ("value", pa.float64())])


def split(feature, threshold, left, right, gain=1.0):
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "gain": gain, "value": None}


def leaf(value):
    return {"feature": None, "threshold": None, "left": None, "right": None, "gain": None, "value": value}


def day(n):
    return DAY + dt.timedelta(days=n)


def test_alert_transitions(spark):
    at = [dt.datetime(2025, 3, 1 + n, 6) for n in range(5)]
    statuses = ["ok", "ok", "data_drift", "model_stale", "insufficient_history"]
    rows = [(t, t.date(), "S", s, "none", "made up") for t, s in zip(at, statuses)]
    alerts = spark.createDataFrame(rows, "logged_at timestamp, as_of date, site_id string, status string, "
                                         "action string, reason string")
    got = gov.alert_transitions(alerts).orderBy("change_no").collect()
    assert [(r.from_status, r.to_status, r.from_since, r.entered_alarm, r.left_alarm) for r in got] == [
        ("ok", "data_drift", at[0], True, False), ("data_drift", "model_stale", at[2], False, False),
        ("model_stale", "insufficient_history", at[3], False, True)]


def test_restating_scores_twice_changes_nothing_more(spark):
    at = dt.datetime(2025, 4, 1)
    merged = spark.createDataFrame([("S", day(0), 2.0, None, 1.0, "r", None, None, None, at),
                                    ("S", day(1), 2.0, 1.0, 1.5, "r", 1.0, 1.0, 0.25, at)], SCHEMAS["scored_days"])
    features = spark.createDataFrame([("S", day(0), 3.0, 1.0)], "site_id string, date date, "
                                     "target_log_streamflow_next_day double, log_streamflow_t double")
    once = sc.restate_scores(merged, features, 2)
    rows = once.orderBy("date").collect()
    assert (rows[0].error, rows[0].se_persistence) == (-1.0, 4.0)
    assert rows[1].stored_rolling_pi is None and rows[1].rolling_pi == pytest.approx(1 - 2 / 4.25)
    again = sc.restate_scores(once.select(*sc.SCORE_COLUMNS), features, 2).orderBy("date").collect()
    assert [r.rolling_pi for r in again] == [r.rolling_pi for r in rows]
