"""Jobs that read CSV files: records of any length, quoted values, and missing files."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillflow.plans import jobs
from tillflow.sources.raw import LINE_COLUMNS, OPTION_COLUMNS, RAW_CALENDAR, RAW_LINES, RAW_OPTIONS

# Made-up lines: a quoted name with comma, quotes and line break, a short record, a long one,
# and one with unreadable numbers.
LINES = [
    'North,R1,2024-01-02 10:00:00,O1,U1,,true,USD,L1,Mains,"Pie, ""large""\nhot",12.50,2',
    "North,R1,2024-01-02 10:00:00,O1,U1,,true,USD,L2,Mains,Tea",
    "North,R1,2024-01-03 10:00:00,O2,U1,,true,USD,L3,Mains,Tea,2.00,1,more,fields",
    "North,R1,never,O3,U1,,true,USD,L4,Mains,Tea,cheap,two",
]
CALENDAR = ["2024-01-02,2024,1,1,Tuesday,false,false,", "2024-01-03,year,1,1,Wednesday,false,true,Fair"]


def _files(folder, header: bool) -> dict[str, str]:
    tables = {
        RAW_LINES: (LINE_COLUMNS, LINES[:1] if header else LINES),
        RAW_OPTIONS: (OPTION_COLUMNS, ["O1,L1,Size, Large ,1.50,2.7", "O1,L1,Size,N/A,-1.50,x"]),
        RAW_CALENDAR: (["Date Str", "year"], ["2024-01-02,2024"]) if header else ([], CALENDAR),
    }
    for name, (columns, records) in tables.items():
        (folder / name).mkdir()
        text = "\n".join([",".join(columns)] * header + records) + "\n"
        (folder / name / "part.csv").write_text(text, encoding="utf-8")
    return {name: str(folder / name) for name in tables}


def test_silver_keeps_every_csv_record(spark, tmp_path):
    _files(tmp_path, header=False)
    silver = str(tmp_path / "silver")
    counts = {r["tbl"]: r["rows"] for r in jobs.build_silver_from_csv(spark, str(tmp_path), silver).collect()}
    assert counts == {"order_items": 4, "order_item_options": 2, "date_dim": 2}
    lines = {r["line_id"]: r for r in jobs.read_silver_lines(spark, silver).collect()}
    assert lines["L1"]["item_name"] == 'Pie, "large"\nhot'
    assert (lines["L2"]["item_name"], lines["L2"]["price"], lines["L2"]["qty"]) == ("Tea", None, None)
    assert (lines["L3"]["price"], lines["L3"]["qty"]) == (Decimal("2.00"), 1)
    assert (lines["L4"]["order_date"], lines["L4"]["price"], lines["L4"]["qty"]) == (None, None, None)
    days = {r["date_str"]: r for r in spark.read.parquet(f"{silver}/date_dim").collect()}
    assert days["2024-01-03"]["year"] is None and days["2024-01-03"]["holiday_name"] == "Fair"


def test_files_with_header_are_appended(spark, tmp_path):
    paths, store = _files(tmp_path, header=True), str(tmp_path / "store")
    for times in (1, 2):
        counts = {r["tbl"]: r["rows"] for r in jobs.load_csv_files(spark, paths, store).collect()}
        assert counts == {"order_items": 1, "order_item_options": 2, "date_dim": 1}
        assert spark.read.parquet(f"{store}/order_item_options").count() == 2 * times
    options = spark.read.parquet(f"{store}/order_item_options").distinct().collect()
    assert {(r["option_name"], r["option_price"], r["option_quantity"]) for r in options} == {(" Large ", 1.5, 2), (None, -1.5, None)}
    assert spark.read.parquet(f"{store}/date_dim").columns == ["date_str", "year"]


def test_nothing_is_written_when_a_file_is_missing_or_a_name_unknown(spark, tmp_path):
    paths, store = _files(tmp_path, header=True), tmp_path / "store"
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        jobs.load_csv_files(spark, paths | {RAW_CALENDAR: str(tmp_path / "absent")}, str(store))
    with pytest.raises(ValueError, match="unknown table"):
        jobs.load_csv_files(spark, paths, str(store), only=["order_items", "drinks"])
    assert not store.exists()
