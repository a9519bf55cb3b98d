"""Batch jobs that write tables: bronze snapshot, silver, gold, curated load,
landing ingest and a date-range refresh of silver lines.

Every job takes its input and output locations as arguments, replaces (or,
for the landing ingest, appends to) exactly the tables it names, and returns
a small manifest DataFrame of ``(tbl, rows)`` counted while writing.  Reruns
overwrite the same tables, so a job restarted after a failure at any point
ends with the same tables as one clean run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import clean as clean_ops
from tillflow.operators import conform, feeds, landing, marts
from tillflow.operators.clean import REQUIRED_LINE_COLUMNS, require_columns
from tillflow.operators.day_lookup import with_found
from tillflow.operators.identities import linked_identities, with_person
from tillflow.operators.repair import mend_lines
from tillflow.operators.repeats import repeat_marks, with_may_repeat
from tillflow.operators.status_history import customer_moments, customer_status_history, with_status_at_order
from tillflow.session import configure, cut_lineage, stage
from tillflow.sources import sinks
from tillflow.sources.files import csv_header_scan, csv_permissive_scan
from tillflow.sources.raw import RAW_CALENDAR, RAW_LINES, RAW_OPTIONS, RAW_SCHEMAS, RAW_TABLES, read_raw

# Silver and curated table names, keyed like the landed tables they come from.
SILVER_NAMES = {RAW_LINES: "order_items", RAW_OPTIONS: "order_item_options", RAW_CALENDAR: "date_dim"}

GOLD_TABLES = (
    "fact_orders",
    "sales_summary",
    "item_performance",
    "customer_metrics",
    "weekly_trends",
    "holiday_vs_nonholiday",
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# Bronze.


def snapshot_to_bronze(spark: SparkSession, raw_root: str, bronze_root: str) -> DataFrame:
    """Copy each landed table, every row and column unchanged, to its own
    bronze folder, replacing the previous copy."""
    configure(spark)
    rows = [
        (name, sinks.overwrite_parquet(read_raw(spark, raw_root, name), _path(bronze_root, name)))
        for name in RAW_TABLES
    ]
    return sinks.manifest(spark, rows)


# Silver.


def silver_frames(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "order_items": conform.silver_order_items(raw[RAW_LINES]),
        "order_item_options": conform.silver_order_item_options(raw[RAW_OPTIONS]),
        "date_dim": conform.silver_date_dim(raw[RAW_CALENDAR]),
    }


def _landed(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_root, name) for name in RAW_TABLES}


def build_silver(spark: SparkSession, raw_root: str, silver_root: str) -> DataFrame:
    """Type the three landed tables and replace the silver tables.

    Lines are written one folder per ``order_date`` (NULL dates in the
    default partition) so date-bounded readers prune whole folders.
    """
    configure(spark)
    return _write_silver(spark, _landed(spark, raw_root), silver_root)


def build_silver_from_csv(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """The silver tables from bronze folders of CSV files without header.

    Each folder bears the name of its landed table, and a value's place in its record
    names its column.  No record is dropped: see :func:`csv_permissive_scan`.
    """
    configure(spark)
    bronze = {name: csv_permissive_scan(spark, _path(bronze_root, name), RAW_SCHEMAS[name]) for name in RAW_TABLES}
    return _write_silver(spark, bronze, silver_root)


def _write_silver(spark: SparkSession, raw: Mapping[str, DataFrame], silver_root: str) -> DataFrame:
    frames = silver_frames(raw)
    rows = [
        (
            "order_items",
            sinks.overwrite_partitioned(
                frames["order_items"], _path(silver_root, "order_items"), ["order_date"]
            ),
        ),
        ("order_item_options", sinks.overwrite_parquet(frames["order_item_options"], _path(silver_root, "order_item_options"))),
        ("date_dim", sinks.overwrite_parquet(frames["date_dim"], _path(silver_root, "date_dim"))),
    ]
    return sinks.manifest(spark, rows)


def read_silver_lines(spark: SparkSession, silver_root: str) -> DataFrame:
    lines = spark.read.parquet(_path(silver_root, "order_items"))
    if "order_date" in lines.columns:
        lines = lines.withColumn("order_date", F.col("order_date").cast("date"))
    return lines


def refresh_silver_dates(
    spark: SparkSession, raw_root: str, silver_lines_path: str, from_date: str, to_date: str
) -> DataFrame:
    """Replace the silver line partitions of ``[from_date, to_date]`` by the
    landed lines of those dates; all other partitions, the NULL-date one
    included, stay as they are.  A day without landed lines ends up empty.
    Returns the table after the refresh."""
    configure(spark)
    silver = conform.silver_order_items(read_raw(spark, raw_root, RAW_LINES))
    in_range = silver.where(F.col("order_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    written = spark.read.parquet(silver_lines_path)
    day = F.col("order_date").cast("date")
    stale = (
        written.where(day.between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
        .select(day.alias("order_date"))
        .distinct()
        .join(in_range.select("order_date").distinct(), "order_date", "left_anti")
        .collect()
    )
    sinks.replace_partitions(in_range, silver_lines_path, ["order_date"])
    nothing = in_range.drop("order_date").limit(0)
    for row in stale:
        sinks.overwrite_parquet(nothing, f"{silver_lines_path}/order_date={row.order_date}")
    return spark.read.parquet(silver_lines_path)


def quarantine_lines(spark: SparkSession, raw_root: str, quarantine_path: str) -> DataFrame:
    """Write the landed lines that gold leaves out to a table of their own, with the reasons,
    replacing its previous content.  Returns the table."""
    configure(spark)
    sinks.overwrite_parquet(feeds.incomplete_lines(read_raw(spark, raw_root, RAW_LINES)), quarantine_path)
    return spark.read.parquet(quarantine_path)


def write_status_history(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Replace two tables: ``customer_history``, the spans of card and membership, and ``order_items``,
    the silver lines with the card and status valid at their time.  Returns the history."""
    configure(spark)
    lines = conform.silver_order_items(read_raw(spark, raw_root, RAW_LINES))
    moments = stage(customer_moments(lines), "customer-moments")
    sinks.overwrite_parquet(customer_status_history(moments), _path(out_root, "customer_history"))
    sinks.overwrite_partitioned(with_status_at_order(lines, moments), _path(out_root, "order_items"), ["order_date"], gathered=True)
    return spark.read.parquet(_path(out_root, "customer_history"))


def repair_lines(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Replace two tables: ``order_items``, silver lines that were mended and that gold can take
    up beside the others, and ``quarantine``, the lines that still lack a value, with their raw
    numbers.  Returns all of them."""
    configure(spark)
    mended = stage(mend_lines(read_raw(spark, raw_root, RAW_LINES)), "mended-lines")
    repaired = mended.where("repaired").drop("raw_price", "raw_quantity", "repaired")
    sinks.overwrite_parquet(repaired, _path(out_root, "order_items"))
    sinks.overwrite_parquet(mended.where("NOT repaired").drop("repaired"), _path(out_root, "quarantine"))
    return mended


def link_customers(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Replace two tables: ``identities``, the person of each customer id and card, and
    ``order_items``, the silver lines with their ``person_id``.  Returns the identities."""
    configure(spark)
    lines = conform.silver_order_items(read_raw(spark, raw_root, RAW_LINES))
    keys = ["customer_id", "loyalty_id"]
    seen = stage(lines.select("order_date", *keys).distinct(), "ids-by-day")
    sinks.overwrite_parquet(linked_identities(seen), _path(out_root, "identities"))
    identities = spark.read.parquet(_path(out_root, "identities"))
    linked = with_found(lines, with_person(seen, identities), keys)
    sinks.overwrite_partitioned(linked, _path(out_root, "order_items"), ["order_date"], gathered=True)
    return identities


# Gold.


def _enriched_from_fact(fact: DataFrame) -> DataFrame:
    """The enriched-line columns the marts read, taken from the written fact."""
    return fact.select(
        "order_id",
        "customer_id",
        F.col("store_name").alias("brand"),
        F.col("item_id").alias("menu_item_id"),
        "item_name",
        "category",
        "quantity",
        F.col("total_sales").alias("line_revenue"),
        "order_date",
        "week_of_year",
        "is_holiday",
    )


def build_gold(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Clean and enrich silver lines, then replace the six gold tables.

    Fails, naming the missing columns, before writing anything if the silver
    lines lack a required column.  The fact table is written first and the
    four calendar-aware marts read it back (columnar, only the columns each
    needs), so the clean-and-join work runs once instead of once per mart.
    The item mart reads clean lines from before the calendar join.
    """
    configure(spark)
    lines = read_silver_lines(spark, silver_root)
    require_columns(lines, REQUIRED_LINE_COLUMNS, "silver order lines")
    spark.read.parquet(_path(silver_root, "order_item_options"))
    calendar = spark.read.parquet(_path(silver_root, "date_dim"))
    clean = clean_ops.clean_lines(lines)
    enriched = clean_ops.enrich_with_calendar(clean, calendar)

    rows = {"fact_orders": sinks.overwrite_parquet(clean_ops.fact_orders(enriched), _path(gold_root, "fact_orders"))}
    fact = _enriched_from_fact(spark.read.parquet(_path(gold_root, "fact_orders")))
    marts_to_write = {
        "sales_summary": marts.sales_summary(fact),
        "item_performance": marts.item_performance(clean),
        "customer_metrics": marts.customer_metrics(fact),
        "weekly_trends": marts.weekly_trends(fact),
        "holiday_vs_nonholiday": marts.holiday_vs_nonholiday(fact),
    }
    for name, df in marts_to_write.items():
        rows[name] = sinks.overwrite_parquet(df, _path(gold_root, name))
    return sinks.manifest(spark, [(name, rows[name]) for name in GOLD_TABLES])


def full_refresh(spark: SparkSession, raw_root: str, silver_root: str, gold_root: str) -> DataFrame:
    """Build silver, then gold from it; gold is not touched when silver fails.
    Returns the silver manifest rows followed by the gold ones."""
    silver = build_silver(spark, raw_root, silver_root)
    gold = build_gold(spark, silver_root, gold_root)
    return silver.unionByName(gold)


# Curated keyed tables.


def _curated_keys(name: str) -> list[str]:
    return {
        "order_items": ["order_id", "line_id"],
        "order_item_options": ["order_id", "line_id", "option_name"],
        "date_dim": ["cal_date"],
    }[name]


def curated_load(spark: SparkSession, raw_root: str, curated_root: str) -> DataFrame:
    """Typed load into keyed tables plus a violations table per table.

    Each keyed table holds one row per full key (the greatest row of the
    key, so reruns pick the same one).  ``<name>_violations`` holds every
    other row: those whose key has a NULL part, and those that repeat a key.  The
    counts are observed while writing.  Rows whose key surely occurs once go
    straight to the keyed table; only the others are brought together by key, in an
    aggregation combined map-side, so a heavily repeated key is reduced inside each task.  Each
    landed table is typed once into a staged Parquet table that the keyed
    table and the violations both read.
    """
    configure(spark)
    stats = []
    for name, parsed in silver_frames(_landed(spark, raw_root)).items():
        columns = parsed.columns
        # File and row number of the staged table tell wholly equal rows apart.
        typed = stage(parsed, f"typed-{name}").select(
            *columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at")
        )
        keys = _curated_keys(name)
        full = F.lit(True)
        for k in keys:
            full = full & F.col(k).isNotNull()
        marks = cut_lineage(repeat_marks(typed.where(full), keys))
        keyed = with_may_repeat(typed.where(full), keys, marks)
        shared = keyed.where("_may_repeat").drop("_may_repeat")
        per_key = shared.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_copies"), F.max(F.struct(*typed.columns)).alias("_row")
        )
        key_obs = Observation(f"keys_{name}")
        single = keyed.where("NOT _may_repeat").select(*columns, F.lit(1).cast("long").alias("_copies"))
        observed = single.unionByName(per_key.select(*[F.col(f"_row.{c}").alias(c) for c in columns], "_copies")).observe(
            key_obs,
            F.count(F.lit(1)).alias("loaded_rows"),
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("full_key_rows"),
            F.count_if(F.col("_copies") > 1).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col("_copies") > 1, F.col("_copies"))), F.lit(0)).alias("repeated_key_rows"),
        )
        sinks.overwrite_parquet(observed.select(*columns), _path(curated_root, name))

        null_obs = Observation(f"null_keys_{name}")
        null_rows = typed.where(~full).observe(null_obs, F.count(F.lit(1)).alias("null_key_rows"))
        repeated = per_key.where(F.col("_copies") > 1).select(
            *keys, F.col("_row._file").alias("_kept_file"), F.col("_row._at").alias("_kept_at")
        )
        left_over = shared.join(repeated, keys).where(
            (F.col("_file") != F.col("_kept_file")) | (F.col("_at") != F.col("_kept_at"))
        )
        sinks.overwrite_parquet(null_rows.select(*columns).unionByName(left_over.select(*columns)), _path(curated_root, f"{name}_violations"))

        k, n = key_obs.get, null_obs.get
        stats.append(
            (
                name,
                int(k["full_key_rows"]) + int(n["null_key_rows"]),
                int(k["loaded_rows"]),
                int(n["null_key_rows"]),
                int(k["repeated_keys"]),
                int(k["repeated_key_rows"]),
            )
        )
    return spark.createDataFrame(
        stats,
        "tbl string, rows bigint, loaded_rows bigint, null_key_rows bigint, repeated_keys bigint, repeated_key_rows bigint",
    )


# Landing files.

LANDING_TARGETS = {RAW_LINES: "order_items", RAW_OPTIONS: "order_item_options", RAW_CALENDAR: "date_dim"}


def ingest_landing_files(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    target_root: str,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Append landing tables to raw store tables with normalized column
    names and numeric price and quantity columns.

    ``inputs`` maps each landing name to its already opened DataFrame, so a
    missing file fails when it is opened, before anything is written.
    ``only`` picks landing or target names to load (default all); an unknown
    name raises before loading.  Targets are created when absent.
    """
    missing = [name for name in LANDING_TARGETS if name not in inputs]
    if missing:
        raise FileNotFoundError(f"landing inputs missing: {', '.join(missing)}")
    by_target = {target: landing_name for landing_name, target in LANDING_TARGETS.items()}
    chosen = list(LANDING_TARGETS) if only is None else []
    for name in only or []:
        if name in LANDING_TARGETS:
            chosen.append(name)
        elif name in by_target:
            chosen.append(by_target[name])
        else:
            raise ValueError(f"unknown table {name!r}; expected one of {sorted(LANDING_TARGETS)}")
    rows = []
    for name in chosen:
        typed = landing.type_by_name(landing.normalize_columns(inputs[name]))
        target = LANDING_TARGETS[name]
        rows.append((target, sinks.append_parquet(typed, _path(target_root, target))))
    return sinks.manifest(spark, rows)


def load_csv_files(
    spark: SparkSession, paths: Mapping[str, str], target_root: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Append landing CSV files with a header row to the raw store tables.

    ``paths`` maps each landing name to its file or folder.  All are opened first, so a
    missing one fails before anything is written.  See :func:`ingest_landing_files`.
    """
    configure(spark)
    return ingest_landing_files(spark, {name: csv_header_scan(spark, path) for name, path in paths.items()}, target_root, only)
