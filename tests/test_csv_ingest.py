"""CSV ingestion: hand-written edge cases, and the sample files against a
brute-force parse with Python's csv module."""

import csv
import datetime as dt
import io
import math
import re


from roadpulse import schema
from roadpulse.sources import csv_files, tables
from tests.conftest import sample_dir
from tests.rows import BASE

SENDER_HEADER = [
    "ID", "Source", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "End_Lat", "End_Lng",
    "Distance(mi)", "Description", "Street", "City", "County", "State", "Zipcode", "Country", "Timezone",
    "Airport_Code", "Weather_Timestamp", "Temperature(F)", "Wind_Chill(F)", "Humidity(%)", "Pressure(in)",
    "Visibility(mi)", "Wind_Direction", "Wind_Speed(mph)", "Precipitation(in)", "Weather_Condition",
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station",
    "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset", "Civil_Twilight",
    "Nautical_Twilight", "Astronomical_Twilight",
]


def _record(**overrides):
    # Made-up report values for the test.
    values = {
        "ID": "C-1", "Source": "DOT-Feed", "Severity": "2", "Start_Time": "2019-03-04 07:15:00",
        "End_Time": "2019-03-04 08:15:00", "Start_Lat": "30.5", "Start_Lng": "-90.25", "End_Lat": "",
        "End_Lng": "", "Distance(mi)": "0", "Description": "Crash on Main St", "Street": "Main St",
        "City": "Springfield", "County": "Green", "State": "IL", "Zipcode": "01234", "Country": "US",
        "Timezone": "US/Central", "Airport_Code": "KSPI", "Weather_Timestamp": "2019-03-04 07:00:00",
        "Temperature(F)": "40.0", "Wind_Chill(F)": "", "Humidity(%)": "80", "Pressure(in)": "29.9",
        "Visibility(mi)": "10", "Wind_Direction": "N", "Wind_Speed(mph)": "5.0", "Precipitation(in)": "NaN",
        "Weather_Condition": "Fair", "Amenity": "False", "Bump": "false", "Crossing": "TRUE",
        "Give_Way": "False", "Junction": "False", "No_Exit": "False", "Railway": "False",
        "Roundabout": "False", "Station": "False", "Stop": "False", "Traffic_Calming": "False",
        "Traffic_Signal": "True", "Turning_Loop": "False", "Sunrise_Sunset": "Day", "Civil_Twilight": "Day",
        "Nautical_Twilight": "Day", "Astronomical_Twilight": "Day",
    }
    values.update(overrides)
    return values


def _csv_text(header, rows):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow([r[h] for h in header])
    return out.getvalue().rstrip("\n").split("\n")


def _lines_df(spark, files):
    rows = []
    for key, lines in files.items():
        rows += [(key, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_key string, line_no int, line string")


def test_edge_cases(spark):
    reordered = list(reversed(SENDER_HEADER))
    good = _csv_text(SENDER_HEADER, [
        _record(),
        _record(ID="C-2", Description='Lane "A", closed\nfor repairs', Severity="3"),
        _record(ID="C-3", Start_Time="2019-03-04 07:15:00.123456789"),
        _record(ID="C-4", Start_Time="2019-02-30 08:15:00"),
        _record(ID="C-5", Start_Time="N/A"),
        _record(ID="C-6", **{"Distance(mi)": "1.5d"}),
    ])
    good[0] = csv_files.BYTE_ORDER_MARK + good[0]
    good = [line + "\r" for line in good] + [""]
    other = _csv_text(reordered, [_record(ID="C-7", City="")])
    other.insert(2, "junk text without enough fields")
    other.append(",".join(_record(ID="C-8").values())[:40])
    lines = _lines_df(spark, {"a.csv": good, "b.csv": other})
    valid, bad = csv_files.ingest_csv_lines(lines, block_lines=3)
    got = {r["id"]: r for r in valid.collect()}
    assert sorted(got) == ["C-1", "C-2", "C-3", "C-7"]
    assert got["C-2"]["description"] == 'Lane "A", closed\nfor repairs'
    assert got["C-2"]["severity"] == 3 and got["C-2"]["line_no"] == 3
    assert got["C-3"]["start_time"] == dt.datetime(2019, 3, 4, 7, 15, 0, 123456)
    assert got["C-1"]["crossing"] is True and got["C-1"]["bump"] is False
    assert math.isnan(got["C-1"]["precipitation_in"]) and got["C-1"]["end_lat"] is None
    assert got["C-1"]["zipcode"] == "01234"
    assert got["C-7"]["city"] is None and got["C-7"]["source_key"] == "b.csv"
    assert valid.columns == schema.REPORT_COLUMNS + ["source_key", "line_no"]
    reasons = sorted((r["source_key"], r["reason"]) for r in bad.collect())
    assert reasons == [("a.csv", "unparsable:distance_mi"), ("a.csv", "unparsable:start_time"),
                       ("a.csv", "unparsable:start_time"), ("b.csv", "wrong_field_count"),
                       ("b.csv", "wrong_field_count")]
    counts = {r["source_key"]: (r["valid_records"], r["quarantined_records"])
              for r in csv_files.ingest_counts(valid, bad).collect()}
    assert counts == {"a.csv": (3, 3), "b.csv": (1, 2)}


_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
_DBL = re.compile(r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)$")


def _parse(value, data_type):
    if value == "":
        return True, None
    name = data_type.simpleString()
    if name == "int":
        return (True, int(value)) if re.fullmatch(r"[+-]?\d+", value) else (False, None)
    if name == "double":
        return (True, float(value)) if _DBL.match(value) else (False, None)
    if name == "timestamp_ntz":
        if not _TS.match(value):
            return False, None
        base, _, frac = value.partition(".")
        try:
            t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
        return True, t.replace(microsecond=int((frac + "000000")[:6]))
    if name == "boolean":
        low = value.lower()
        return (low in ("true", "false")), (low == "true")
    return True, value


def _brute_force(rows):
    by_file = {}
    for key, line_no, line in rows:
        by_file.setdefault(key, []).append((line_no, line))
    out = []
    types = dict(schema.REPORT_FIELDS)
    for key, lines in by_file.items():
        lines.sort()
        text_lines = [ln.removesuffix("\r") for _, ln in lines]
        text_lines[0] = text_lines[0].lstrip(csv_files.BYTE_ORDER_MARK)
        reader, start = csv.reader(io.StringIO("\n".join(text_lines), newline="")), 1
        header = [schema.standard_name(h) for h in next(reader)]
        for fields in reader:
            line_no, start = start + 1, reader.line_num
            if len(fields) != 46:
                continue
            row = dict(zip(header, fields))
            ok, typed = True, {}
            for name in schema.REPORT_COLUMNS:
                good, value = _parse(row[name], types[name])
                ok &= good
                typed[name] = value
            if ok:
                out.append((key, line_no, typed["id"], typed["start_time"], typed["description"],
                            typed["severity"]))
    return sorted(out)


import pytest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_files_match_python_csv(spark, scale):
    lines = tables.csv_lines(spark, sample_dir(scale))
    valid, _ = csv_files.ingest_csv_lines(lines)
    got = sorted(tuple(r) for r in valid.select(
        "source_key", "line_no", "id", "start_time", "description", "severity").collect())
    expected = _brute_force([tuple(r) for r in lines.collect()])
    assert len(got) == len(expected)
    assert got == expected


def test_duplicate_files(spark):
    lines = tables.csv_lines(spark, sample_dir())
    got = sorted(tuple(r) for r in csv_files.duplicate_files(lines).collect())
    content = {}
    for r in lines.orderBy("source_key", "line_no").collect():
        content.setdefault(r["source_key"], []).append(r["line"])
    groups = {}
    for key, body in content.items():
        groups.setdefault(tuple(body), []).append(key)
    expected = sorted((k, min(keys), len(keys)) for keys in groups.values() if len(keys) > 1 for k in keys)
    assert got == expected and len(got) >= 2


def _ingested(spark, lines, **options):
    valid, bad = csv_files.ingest_csv_lines(_lines_df(spark, {"c.csv": lines}), **options)
    return ({r["line_no"]: r["description"] for r in valid.collect()},
            sorted((r["line_no"], r["reason"]) for r in bad.collect()))


@pytest.mark.parametrize("block_lines", [1, 2, 100_000])
def test_quotes_inside_plain_fields_cost_no_other_record(spark, block_lines):
    lines = _csv_text(SENDER_HEADER, [_record(ID=f"C-{i}") for i in range(1, 7)])
    # Made-up street names: a quote that does not start its field is plain text.
    lines[2] = lines[2].replace("Crash on Main St", '6" pipe on Main St')
    lines[4] = lines[4].replace("Crash on Main St", '"Crash" on Main St')
    valid, bad = _ingested(spark, lines, block_lines=block_lines)
    assert sorted(valid) == [2, 3, 4, 6, 7] and valid[3] == '6" pipe on Main St'
    assert bad == [(5, "malformed_quotes")]


@pytest.mark.parametrize("block_lines", [7, 100_000])
def test_a_record_of_many_lines_is_valid(spark, block_lines):
    text = "\n".join(f"line {i}, \"\"{i}\"\"" for i in range(1100))
    lines = _csv_text(SENDER_HEADER, [_record(ID="C-1"), _record(ID="C-2"), _record(ID="C-3")])
    lines[2:3] = lines[2].replace("Crash on Main St", f'"{text}"').split("\n")
    valid, bad = _ingested(spark, lines, block_lines=block_lines)
    assert sorted(valid) == [2, 3, 1103] and bad == []
    assert valid[3] == text.replace('""', '"')


def test_a_quote_open_at_the_end_of_the_file_is_quarantined(spark):
    lines = _csv_text(SENDER_HEADER, [_record(ID=f"C-{i}") for i in range(1, 7)])
    # A made-up broken record: its description opens a quote that never closes.
    lines.insert(2, lines[1].replace("Crash on Main St", '"Crash on Main St'))
    valid, bad = _ingested(spark, lines, block_lines=3)
    assert sorted(valid) == [2] and bad == [(3, "malformed_quotes")]


def test_no_record_is_lost_to_a_broken_header(spark):
    good = ",".join("" if BASE.get(c) is None else str(BASE[c]) for c in schema.REPORT_COLUMNS)
    header = ",".join(schema.SENDER_COLUMNS)
    files = {"open": [header.replace("Source", '"Source'), good, good], "spaces": [header.replace("ID", " ID "), good],
             "breaks": [header, good.replace("2024-01-05 08:00:00", '"2024-01-05 08:00:00\n"'), good.replace(",2,", ',"2\n",', 1), good]}
    rows = [(key, n, line) for key, parts in files.items() for n, line in enumerate("\n".join(parts).split("\n"), 1)]
    lines = spark.createDataFrame(rows, "source_key string, line_no int, line string")
    valid, failed = csv_files.ingest_csv_lines(lines)
    assert [(r["source_key"], r["line_no"]) for r in valid.collect()] == [("breaks", 6)]
    assert sorted(map(tuple, failed.collect())) == [
        ("breaks", 2, "unparsable:start_time"), ("breaks", 4, "unparsable:severity"),
        ("open", 2, "bad_header"), ("open", 3, "bad_header"), ("spaces", 2, "bad_header")]
