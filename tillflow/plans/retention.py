"""A retention period for personal data: ids of people who stopped ordering leave the stored lines.

All sales stay.  The lines and the arrivals are written anew beside the old tables, and readers
switch to both at once when they are complete.  The old files still hold the ids: this library
deletes nothing that an earlier run wrote, so delete them once no reader needs them.  The report
names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.conform import silver_order_items
from tillflow.operators.identities import lapsed_identities, without_ids, without_people
from tillflow.session import configure, cut_lineage
from tillflow.sources.catalog import publish, published
from tillflow.sources.raw import RAW_ARRIVALS, RAW_LINES, table_path
from tillflow.sources.sinks import overwrite_parquet

REPORT_SCHEMA = "people bigint, lines bigint, arrivals bigint, replaced array<string>"


def read_table(spark: SparkSession, raw_root: str, store: str, name: str) -> DataFrame:
    """The lines or arrivals as last rewritten, or as landed if they never were."""
    return spark.read.parquet(published(spark, f"{store}/commits")[1].get(name, table_path(raw_root, name)))


def anonymize_lapsed_customers(spark: SparkSession, raw_root: str, store: str, days: int = 365) -> DataFrame:
    """Remove the customer ids and cards of people without an order in the ``days`` before the latest order date.

    Returns one row: the people, lines and arrivals anonymized, and the paths of the files that
    were replaced.  A repeated run finds nobody and writes nothing.  If another run publishes
    first, this one fails and leaves that run's tables in place.
    """
    configure(spark)
    version, paths = published(spark, f"{store}/commits")
    old = {name: paths.get(name, table_path(raw_root, name)) for name in (RAW_LINES, RAW_ARRIVALS)}
    lines = spark.read.parquet(old[RAW_LINES])
    lapsed = cut_lineage(lapsed_identities(silver_order_items(lines), days))
    people = lapsed.select("person_id").distinct().count()
    if not people:
        return spark.createDataFrame([(0, 0, 0, [])], REPORT_SCHEMA)
    folder = f"{store}/{uuid.uuid4().hex}"

    def rewrite(rows: DataFrame, name: str) -> int:
        seen = Observation()
        overwrite_parquet(rows.observe(seen, F.count_if("anonymized").alias("rows")).drop("anonymized"), f"{folder}/{name}")
        return seen.get["rows"]

    changed = rewrite(without_people(lines, lapsed), RAW_LINES), rewrite(without_ids(spark.read.parquet(old[RAW_ARRIVALS]), lapsed), RAW_ARRIVALS)
    report = spark.createDataFrame([(people, *changed, list(old.values()))], REPORT_SCHEMA)
    overwrite_parquet(report, f"{folder}/report")
    if not publish(spark, f"{store}/commits", version, {name: f"{folder}/{name}" for name in (*old, "report")}):
        raise RuntimeError("another run has replaced the tables meanwhile")
    return report
