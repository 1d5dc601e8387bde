"""The daily totals merge: days in order, reloads leave the table unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile


from rowmill.plans import merge
from tests.conftest import assert_same_rows, duck, odd_dir


def test_merge_all_days_equals_batch_totals(spark):
    path = odd_dir()
    assert_same_rows(merge.traffic_totals_merge(spark, path), duck(path), merge.MERGED_TOTALS_SQL)


def test_reloading_a_day_changes_nothing(spark):
    # Made-up traffic lines over two days.
    schema = "file_name string, offset long, collected_at timestamp, line string"
    t = dt.datetime(2026, 3, 2, 1)
    day1 = spark.createDataFrame([("traffic/2026/03/02/01/c-0.log", 0, t, "1\tA\t10.0.0.1\th\t1\t2\t200"),
                                  ("traffic/2026/03/02/01/c-0.log", 0, t, "1\tA\t10.0.0.1\th\t1\t2\t200")], schema)
    day2 = spark.createDataFrame([("traffic/2026/03/03/01/c-0.log", 0, t, "1\tA\t10.0.0.1\th\t10\t20\t200"),
                                  ("traffic/2026/03/03/01/c-0.log", 7, t, "2\tB\t10.0.0.1\th\t5\tx\t200")], schema)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals"
    assert merge.merge_day(spark, table, dt.date(2026, 3, 2), day1)
    assert merge.merge_day(spark, table, dt.date(2026, 3, 3), day2)
    before = sorted(tuple(r) for r in merge.read_totals_table(spark, table).collect())
    assert not merge.merge_day(spark, table, dt.date(2026, 3, 2), day1)
    after = sorted(tuple(r) for r in merge.read_totals_table(spark, table).collect())
    assert before == after == [("A", 11, 22, 33, dt.date(2026, 3, 3))]
