"""CSV in and out: reading headered report files by path, the one-file CSV
report sink, and the SQL text of the SQL reports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.sources import tables
from tests.conftest import sample_dir


def test_report_csv_round_trip(spark, scratch):
    raw = tables.reports(spark, sample_dir()).drop("source_key", "received_at")
    path = os.path.join(scratch, "csv")
    (raw.toDF(*schema.SENDER_COLUMNS).write.option("header", True)
     .option("escape", "\"").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    back = tables.read_report_csv(spark, path)
    assert back.columns == schema.REPORT_COLUMNS
    assert [f.dataType for f in back.schema.fields] == [t for _, t in schema.REPORT_FIELDS]
    no_empty = F.lit(True)
    for name, data_type in schema.REPORT_FIELDS:
        if data_type.simpleString() == "string":
            no_empty = no_empty & (F.col(name).isNull() | (F.col(name) != ""))
    original = raw.filter(no_empty)
    assert back.filter(no_empty).exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
