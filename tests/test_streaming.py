"""Streams over a landing folder that receives the raw lines in several
files, with a stop and restart in the middle: the final tables equal what
the batch operators compute over the whole table."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillflow.operators import clean as clean_ops
from tillflow.operators import conform
from tillflow.streaming import daily_brand_sales, line_dedup, line_ingest

PARTS = 4


def _land(folder, table, first, last):
    """Write row slices [first, last) of the raw line table as arrival files,
    each newer than the one before."""
    step = -(-table.num_rows // PARTS)
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing(tmp_path, roots):
    table = pq.read_table(f"{roots['odd']}/raw_order_items.parquet")
    folder = tmp_path / "landing"
    folder.mkdir()
    return str(folder), table


def _run_twice(run, folder, table, tmp_path):
    _land(folder, table, 0, 2)
    run(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    _land(folder, table, 2, PARTS)
    return run(str(tmp_path / "out"), str(tmp_path / "checkpoint"))


def test_ingest_resumes_exactly_once(spark, landing, tmp_path, roots):
    folder, table = landing

    def run(out, ck):
        return line_ingest.ingest_available(spark, folder, out, ck, max_files_per_trigger=1)

    result = _run_twice(run, folder, table, tmp_path)
    expected = conform.silver_order_items(spark.read.parquet(f"{roots['odd']}/raw_order_items.parquet"))
    assert_same_rows(result.select(*expected.columns).collect(), expected.collect(), "ingest")


def test_daily_brand_totals_survive_restart(spark, landing, tmp_path, roots):
    folder, table = landing

    def run(out, ck):
        return daily_brand_sales.run_daily_brand_sales(spark, folder, out, ck, max_files_per_trigger=1)

    result = _run_twice(run, folder, table, tmp_path)
    raw = spark.read.parquet(f"{roots['odd']}/raw_order_items.parquet")
    clean = clean_ops.clean_lines(conform.silver_order_items(raw)).where(F.col("order_date").isNotNull())
    expected = clean.groupBy("order_date", "brand").agg(
        F.count(F.lit(1)), F.sum("quantity"), F.sum("line_revenue").cast("decimal(31,2)")
    ).collect()
    assert_same_rows(result.collect(), expected, "daily totals")
    compacted = daily_brand_sales.compact_totals(spark, str(tmp_path / "out"), str(tmp_path / "compact"))
    assert_same_rows(compacted.collect(), expected, "compacted totals")


def test_dedup_keeps_first_arrival(spark, landing, tmp_path):
    folder, table = landing

    def run(out, ck):
        return line_dedup.run_line_dedup(spark, folder, out, ck, max_files_per_trigger=1)

    result = _run_twice(run, folder, table, tmp_path)
    typed = conform.silver_order_items(spark.createDataFrame(table.to_pandas())).select(*line_dedup.DEDUP_COLUMNS)
    expected, seen = [], set()
    for row in typed.collect():
        key = (row["order_id"], row["line_id"])
        if None in key:
            expected.append(tuple(row))
        elif key not in seen:
            seen.add(key)
            expected.append(tuple(row))
    assert_same_rows(result.collect(), expected, "first arrivals")
