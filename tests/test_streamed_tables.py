"""Streams over landed tables, whether a table is one file or a folder of part files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tillflow.plans import streams
from tillflow.sources.raw import RAW_LINES, RAW_OPTIONS, table_path

STREAMS = ("streaming_line_ingest", "streaming_daily_brand_sales", "streaming_line_dedup", "streaming_order_revenue")


@pytest.fixture(scope="module")
def landed(spark, roots, tmp_path_factory):
    """The same rows twice: each table as one file, and as a folder of two part files."""
    whole, parts = (tmp_path_factory.mktemp(name) for name in ("whole", "parts"))
    for name in (RAW_LINES, RAW_OPTIONS):
        rows = pq.read_table(table_path(roots["odd"], name)).slice(0, 300)
        pq.write_table(rows, table_path(str(whole), name))
        folder = Path(table_path(str(parts), name))
        folder.mkdir()
        for i in range(2):
            pq.write_table(rows.slice(i * 150, 150), folder / f"part-{i}.parquet")
            os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i,) * 2)
    return str(whole), str(parts)


@pytest.mark.parametrize("name", STREAMS)
def test_folder_of_part_files_gives_the_same_rows_as_one_file(spark, landed, name):
    whole, parts = (getattr(streams, name)(spark, root) for root in landed)
    assert whole.count() > 0
    assert_same_rows(parts.select(*whole.columns).collect(), whole.collect(), name)
