"""Real CSV files read in parallel parts, and archives restored without loss.
All rows are made up for the tests."""

import csv
import datetime as dt
import os
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.sources import archive, csv_files, tables
from tests.rows import BASE, raw_rows

ODD_TEXTS = ["", None, " both ends ", 'say "hi"', '"', '""', "a,b", "line\nbreak", "mac\rbreak", "dos\r\nbreak", "ends\r", "\r", "\n", "\n\n,\"",
             "back\\slash", '\\"', "\\", "NaN", "null", "007", "2020-01-01", "true", "été 漢字", " ", "﻿", "#x", "\t", "x" * 30_000]


@pytest.fixture()
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archive_restores_every_value(spark, scratch, small_parts):
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, float("nan"), None, 123456789.12345679]
    rows = [{"id": f"A-{i}", "description": text, "street": ODD_TEXTS[i % 7], "start_lat": numbers[i % len(numbers)],
             "start_time": dt.datetime(2020, 2, 29, 1, 2, 3, i), "end_time": None, "zipcode": "01234", "amenity": i % 2 == 0}
            for i, text in enumerate(ODD_TEXTS * 3)]
    table = raw_rows(spark, rows + rows[:2])
    path = os.path.join(scratch, "archive")
    archive.write_archive(table, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1 and os.path.getsize(os.path.join(path, files[0])) > 30_000
    back = archive.restore_archive(spark, path, schema.RAW_SCHEMA)
    assert back.schema == schema.RAW_SCHEMA and spark.read.text(path).rdd.getNumPartitions() > 5
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    with pytest.raises(ValueError):
        archive.restore_archive(spark, path, schema.REPORT_SCHEMA)
    archive.write_archive(table.limit(0), os.path.join(scratch, "empty"))
    assert archive.restore_archive(spark, os.path.join(scratch, "empty"), schema.RAW_SCHEMA).collect() == []


def test_many_tasks_write_one_archive(spark, scratch):
    table = raw_rows(spark, [{"id": f"W-{i}"} for i in range(200)]).repartition(4).localCheckpoint()
    task = F.udf(lambda _: str(TaskContext.get().partitionId()))("id")
    # A length that changes with every reading: such rows have no fixed place in the file.
    unsteady = F.udf(lambda _: "x" * random.SystemRandom().randrange(1_000))("id")
    for name, street, tasks in (("steady", task, 4), ("unsteady", F.concat(task, unsteady), 1)):
        path = os.path.join(scratch, name)
        archive.write_archive(table.withColumn("street", street), path)
        assert len([f for f in os.listdir(path) if f[0] not in "._"]) == 1 and "_unfinished" not in os.listdir(path)
        back = archive.restore_archive(spark, path, schema.RAW_SCHEMA).collect()
        assert sorted(r["id"] for r in back) == sorted(f"W-{i}" for i in range(200))
        assert len({r["street"][0] for r in back}) == tasks


def _report_file(path, records, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=ending)
        writer.writerow(schema.SENDER_COLUMNS)
        writer.writerows(records)


def test_large_files_are_parsed_by_many_tasks(spark, scratch, small_parts):
    pick, folder = random.Random(1), os.path.join(scratch, "csv")
    os.makedirs(folder)
    words = ["crash", "on, the", 'so "called"', "road\nclosed", "two\n\nlines", "slow"]
    expected = []
    for number, ending in enumerate(["\n", "\r\n"]):
        records = []
        for i in range(120):
            row = {**BASE, "id": f"C-{number}-{i}", "description": " ".join(pick.choice(words) for _ in range(pick.randrange(1, 60)))}
            records.append(["" if row[c] is None else str(row[c]) for c in schema.REPORT_COLUMNS])
        path = os.path.join(folder, f"{number}.csv")
        _report_file(path, records, ending)
        with open(path, newline="", encoding="utf-8") as text:
            expected += [(r[0], r[schema.REPORT_COLUMNS.index("description")]) for r in list(csv.reader(text))[1:]]
    got = tables.read_report_csv(spark, folder)
    assert got.schema.names == schema.REPORT_COLUMNS
    assert sorted((r["id"], r["description"]) for r in got.collect()) == sorted(expected)
    numbered = csv_files.file_lines(spark, os.path.join(folder, "0.csv")).collect()
    with open(os.path.join(folder, "0.csv"), encoding="utf-8", newline="") as text:
        assert [r["line"] for r in sorted(numbered, key=lambda r: r["line_no"])] == text.read().split("\n")[:-1]
