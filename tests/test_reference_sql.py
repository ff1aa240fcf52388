"""Each job against its independent DuckDB statement on the sf0.01 sample."""

import pytest

from roadpulse.operators.clusters_sql import CLUSTER_SQL
from roadpulse.operators.history_sql import HISTORY_SQL
from roadpulse.operators.nearby_sql import NEARBY_SQL
from roadpulse.operators.quality_sql import QUALITY_SQL
from roadpulse.operators.reports_sql import REPORT_SQL
from roadpulse.plans import jobs
from roadpulse.plans.batch_sql import BATCH_SQL
from roadpulse.sources.csv_files_sql import CSV_SQL
from roadpulse.sources.uploads_sql import UPLOAD_SQL
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import sample_dir

ALL_SQL = {**REPORT_SQL, **QUALITY_SQL, **UPLOAD_SQL, **CLUSTER_SQL, **BATCH_SQL, **CSV_SQL, **NEARBY_SQL, **HISTORY_SQL}


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, sample_dir())
    expected, columns = duck_rows(duck, ALL_SQL[name])
    assert df.columns == columns
    assert_same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(jobs, name)(spark, sample_dir("odd"))
    expected, columns = duck_rows(duck_odd, ALL_SQL[name])
    assert df.columns == columns
    assert_same_rows(spark_rows(df), expected)
