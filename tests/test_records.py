"""The reduction of deliveries to current records."""

import datetime as dt

from gaugewise.operators.records import current_records

SCHEMA = ("site_id string, date date, streamflow_cfs double, approval_status string, qualifier string, "
          "last_modified timestamp, precip_mm double, tmax_c double, tmin_c double")


def test_deliveries_are_sorted_once(spark, capsys):
    day, early, late = dt.date(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 2, 1)
    rows = spark.createDataFrame([("a", day, flow, "P", None, at, 0.0, 1.0, 0.0) for flow, at in ((5.0, early), (3.0, late), (9.0, None))], SCHEMA)
    current = current_records(rows, ["streamflow_cfs"])
    assert [tuple(r) for r in current.collect()] == [("a", day, 3.0)]
    current.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("- Sort [") == 1 and plan.count("- Exchange") == 1
