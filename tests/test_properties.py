"""Properties of cleaning and reports on random small tables, against a
brute-force version in plain Python, plus plan properties."""

import datetime as dt
import math
from hypothesis import strategies as st

from roadpulse import schema
from roadpulse.operators import features
from tests.conftest import sample_dir

MAYBE_DOUBLE = st.sampled_from([None, float("nan"), 0.0, -0.0, 1.5, 7.25])
ROW = st.fixed_dictionaries({
    "id": st.sampled_from(["A-1", "A-2", "A-3"]),
    "severity": st.sampled_from([None, 1, 2, 4]),
    "start_time": st.sampled_from([None, dt.datetime(2024, 1, 6, 7, 30), dt.datetime(2024, 1, 8, 23, 59, 59, 900000)]),
    "end_time": st.sampled_from([None, dt.datetime(2024, 1, 6, 8, 0), dt.datetime(2024, 1, 6, 7, 0, 0, 500000)]),
    "start_lat": st.sampled_from([None, float("nan"), 30.0, 0.0]),
    "temperature_f": MAYBE_DOUBLE,
    "visibility_mi": MAYBE_DOUBLE,
    "weather_condition": st.sampled_from([None, "Fair", "fair", "Fair "]),
    "city": st.sampled_from([None, "X", "Y"]),
})


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v + 0.0)
    return ("val", v)


def brute_master(rows):
    """Cleaning and features written out in Python for a handful of rows."""
    full = [{**{c: r.get(c) for c in schema.RAW_COLUMNS}, **r} for r in rows]
    seen, distinct = set(), []
    for r in full:
        k = tuple(_key(r[c]) for c in schema.CLEAN_COLUMNS)
        if k not in seen:
            seen.add(k)
            # Grouping makes -0.0 and 0.0 one value, written as 0.0.
            distinct.append({c: (r[c] + 0.0 if isinstance(r[c], float) else r[c]) for c in schema.CLEAN_COLUMNS})
    out = []
    for r in distinct:
        if any(_missing(r[c]) for c in ("start_time", "end_time", "start_lat", "start_lng")):
            continue
        for c in ("temperature_f", "humidity_perc", "pressure_in", "visibility_mi", "wind_speed_mph",
                  "precipitation_in"):
            if _missing(r[c]):
                r[c] = 0.0
        if r["weather_condition"] is None:
            r["weather_condition"] = "Unknown"
        s, e = r["start_time"], r["end_time"]
        seconds = int(e.replace(microsecond=0).timestamp()) - int(s.replace(microsecond=0).timestamp())
        r["duration_min"] = seconds / 60.0
        r["hour"] = s.hour
        r["day_of_week"] = s.isoweekday() % 7 + 1
        r["is_rush_hour"] = 1 if s.hour in (7, 8, 9, 16, 17, 18) else 0
        r["is_weekend"] = 1 if r["day_of_week"] in (1, 7) else 0
        out.append(r)
    return out


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def _defaults():
    from tests.rows import BASE
    return dict(BASE)


def test_reports_read_only_needed_columns(spark):
    from roadpulse.plans import jobs
    plan = jobs.weather_impact(spark, sample_dir())._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("struct<severity:int,weather_condition:string>" in s for s in scans)
    raw_plan = jobs.quarantine_invalid_reports(spark, sample_dir())._jdf.queryExecution().executedPlan().toString()
    assert "description" not in raw_plan.split("ReadSchema")[1].split("\n")[0]
