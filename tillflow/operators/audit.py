"""Load audits and spot checks over the raw, clean and gold tables.

These are the checks a data team runs after each load: row counts per
table, key uniqueness, foreign keys, unparseable values, time ranges and
the newest lines.  All of them are aggregations or top-k sorts that Spark
runs distributed; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import (
    blank_as_null,
    clean_text,
    iso_date,
    iso_timestamp,
    lenient_number,
    money_total,
    plain_decimal,
    plain_int,
)
from tillflow.functions.scalars import fact
from tillflow.operators.clean import COMPLETE_LINE_COLUMNS
from tillflow.operators.conform import silver_order_items
from tillflow.operators.repeats import repeat_marks, with_may_repeat

# Key parts of the curated order-line and option tables; the calendar's key
# is its date read from date_str.
LINE_KEY = ("order_id", "lineitem_id")
OPTION_KEY = ("order_id", "lineitem_id", "option_name")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame], label: str = "tbl") -> DataFrame:
    """One labelled row count per table, repeats and NULL rows included."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
            for name, df in tables.items()
        ]
    )


def curated_key_columns(table: str) -> list[Column]:
    """Key expressions of a curated table: parts trimmed, empty as NULL."""
    if table == "order_items":
        return [clean_text(c).alias(c) for c in LINE_KEY]
    if table == "order_item_options":
        return [clean_text(c).alias(c) for c in OPTION_KEY]
    if table == "date_dim":
        return [F.date_format(iso_date("date_str"), "yyyy-MM-dd").alias("cal_date")]
    raise ValueError(f"unknown curated table {table!r}")


def _key_names(table: str) -> tuple[str, ...]:
    return {
        "order_items": LINE_KEY,
        "order_item_options": OPTION_KEY,
        "date_dim": ("cal_date",),
    }[table]


def curated_row_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each keyed curated table can hold: distinct keys with no NULL part.

    ``raw`` maps curated names (order_items, order_item_options, date_dim) to
    the landed tables.  Each count is a two-level distinct aggregation, so it
    shuffles key columns only and a hot key stays spread over tasks.
    """
    frames = []
    for name, df in raw.items():
        names = _key_names(name)
        keyed = df.select(*curated_key_columns(name))
        frames.append(
            keyed.agg(F.count_distinct(*[F.col(n) for n in names]).alias("rows")).select(
                F.lit(name).alias("tbl"), "rows"
            )
        )
    return _union_all(frames)


def key_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every full key value held by two or more raw rows.

    Rows whose key surely occurs once are left out first, so only few whole rows are
    moved.  Of the others each distinct raw row is counted per key (exact repeats merge in
    the map-side partial aggregate), then the key's row count and number of
    distinct row versions follow from a narrow second aggregate.  ``identical``
    is true when all rows of the key are equal in every raw column.
    """
    frames = []
    for name, df in raw.items():
        names = _key_names(name)
        keyed = df.select(*curated_key_columns(name), *[F.col(c).alias(f"_raw_{c}") for c in df.columns])
        full = F.lit(True)
        for n in names:
            full = full & F.col(n).isNotNull()
        keyed = keyed.where(full)
        shared = with_may_repeat(keyed, names, repeat_marks(keyed, names)).where("_may_repeat")
        versions = shared.groupBy(*names, *[f"_raw_{c}" for c in df.columns]).count()
        per_key = (
            versions.groupBy(*names)
            .agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("n") >= 2)
        )
        parts = [F.col(n) for n in names] + [F.lit(None).cast("string")] * (3 - len(names))
        frames.append(
            per_key.select(
                F.lit(name).alias("tbl"),
                *[p.cast("string").alias(f"k{i + 1}") for i, p in enumerate(parts)],
                "n",
                (F.col("versions") == 1).alias("identical"),
            )
        )
    return _union_all(frames)


def order_time_range(silver_lines: DataFrame) -> DataFrame:
    """Least and greatest parsed order time; unparseable times are ignored."""
    return silver_lines.agg(F.min("order_ts").alias("min_ts"), F.max("order_ts").alias("max_ts"))


def distinct_entities(raw_lines: DataFrame) -> DataFrame:
    """Exact distinct store ids and brand names, compared as stored."""
    return raw_lines.agg(
        F.count_distinct(blank_as_null("restaurant_id")).alias("distinct_restaurant_ids"),
        F.count_distinct(blank_as_null("app_name")).alias("distinct_app_names"),
    )


def top_groups(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` key groups with the most rows, as stored (empty as NULL).

    Ties break on the keys ascending, NULL last.  Spark plans the sort and
    limit as a per-partition top-k followed by a merge of k rows per task.
    """
    grouped = df.groupBy(*[blank_as_null(c).alias(c) for c in keys]).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("n").desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return grouped.orderBy(*order).limit(k)


def top_brands(raw_lines: DataFrame, k: int = 20) -> DataFrame:
    return top_groups(raw_lines, ["app_name"], k)


def top_brand_locations(raw_lines: DataFrame, k: int = 20) -> DataFrame:
    return top_groups(raw_lines, ["app_name", "restaurant_id"], k)


# Raw columns shown by the newest-lines spot check, in tie-break order.
LATEST_LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "app_name",
    "restaurant_id",
    "item_category",
    "item_name",
    "item_price",
    "item_quantity",
)


def latest_lines(raw_lines: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` newest raw lines with their raw text, newest first.

    Ties (many lines share an order time) break on the remaining columns,
    NULL last, so the result is deterministic.
    """
    rows = raw_lines.select(
        "order_id",
        F.col("user_id").alias("customer_id"),
        "app_name",
        "restaurant_id",
        "item_category",
        "item_name",
        "item_price",
        "item_quantity",
        iso_timestamp("creation_time_utc").alias("order_ts"),
    )
    order = [F.col("order_ts").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in LATEST_LINE_COLUMNS
    ]
    return rows.orderBy(*order).limit(k)


def non_numeric_audit(raw_lines: DataFrame, k: int = 50) -> DataFrame:
    """Up to ``k`` raw (price, quantity) pairs that fail numeric conversion:
    a price that is not a plain decimal fitting decimal(18,2) or a quantity
    that is not a plain integer; NULL and empty fail too."""
    bad = plain_decimal("item_price", 18, 2).isNull() | plain_int("item_quantity").isNull()
    return (
        raw_lines.where(bad)
        .select("item_price", "item_quantity")
        .orderBy(F.col("item_price").asc_nulls_first(), F.col("item_quantity").asc_nulls_first())
        .limit(k)
    )


def stage_profile(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Row counts of clean lines, enriched lines and the item mart, in one pass.

    The calendar is reduced to its multiplicity per date (a bounded table),
    so the enriched count is the sum of each clean line's match count (at
    least one) and no enriched row has to exist.  The item mart's row count
    is the number of (item id, name, category) groups.
    """
    per_day = (
        calendar.where(F.col("cal_date").isNotNull())
        .groupBy("cal_date")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    lines = clean.join(per_day, clean["order_date"] == per_day["cal_date"], "left")
    per_item = lines.groupBy("menu_item_id", "item_name", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("matches"), F.lit(1))).alias("enriched"),
    )
    totals = per_item.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("clean_lines"),
        F.coalesce(F.sum("enriched"), F.lit(0)).cast("bigint").alias("enriched_lines"),
        F.count(F.lit(1)).alias("item_performance"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows"))
                    for n in ("clean_lines", "enriched_lines", "item_performance")
                ]
            )
        ).alias("s")
    ).select("s.stage", "s.rows")


def _key_audit(children: DataFrame, parents: DataFrame, keys: Sequence[str], relation: str) -> DataFrame:
    matched = parents.select(*keys).distinct().withColumn("_parent", F.lit(True))
    joined = children.select(*keys).join(matched, list(keys), "left")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(null_key).alias("null_key_rows"),
        F.count_if(~null_key & F.col("_parent").isNull()).alias("orphan_rows"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "null_key_rows", "orphan_rows")


def foreign_key_audit(clean: DataFrame, silver_options: DataFrame, calendar: DataFrame) -> DataFrame:
    """Children, NULL keys and orphans for options to lines and lines to calendar.

    Parents are reduced to their distinct keys before the join, so the join
    never multiplies child rows; the calendar's distinct dates are a bounded
    table the planner broadcasts.
    """
    options = _key_audit(silver_options, clean, ["order_id", "line_id"], "options_to_lines")
    parent_days = calendar.where(F.col("cal_date").isNotNull()).select(
        F.col("cal_date").alias("order_date")
    )
    days = _key_audit(clean, parent_days, ["order_date"], "lines_to_calendar")
    return options.unionByName(days)


def currency_audit(silver_lines: DataFrame) -> DataFrame:
    """Lines, clean lines and clean revenue per currency code as written."""
    complete = F.lit(True)
    for c in COMPLETE_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    revenue = F.when(complete, F.col("price") * F.col("qty"))
    return silver_lines.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete).alias("clean_lines"),
        money_total(revenue).alias("revenue"),
    )


# Quantity and money columns of each gold table.
GOLD_MEASURES = {
    "fact_orders": ("quantity", "total_sales"),
    "sales_summary": ("total_quantity", "total_sales"),
    "customer_metrics": (None, "lifetime_value"),
    "weekly_trends": ("weekly_quantity", "weekly_sales"),
    "holiday_vs_nonholiday": ("total_quantity", "total_sales"),
    "item_performance": ("total_quantity_sold", "total_revenue"),
}


def gold_revenue_reconciliation(
    gold: Mapping[str, DataFrame], enriched: DataFrame, clean: DataFrame
) -> DataFrame:
    """Totals of each gold table against the revenue of the lines it came from.

    The expected revenues are one-row aggregates computed once.
    ``customer_metrics`` has no quantity column, so its quantity is NULL.
    """
    enriched_revenue = fact(enriched.agg(money_total("line_revenue")))
    clean_revenue = fact(clean.agg(money_total("line_revenue")))
    frames = []
    for name, df in gold.items():
        qty_col, money_col = GOLD_MEASURES[name]
        quantity = (
            F.coalesce(F.sum(qty_col), F.lit(0)).cast("bigint") if qty_col else F.lit(None).cast("bigint")
        )
        expected = clean_revenue if name == "item_performance" else enriched_revenue
        frames.append(
            df.agg(quantity.alias("total_quantity"), money_total(money_col).alias("total_revenue"))
            .select(
                F.lit(name).alias("tbl"),
                "total_quantity",
                "total_revenue",
                expected.alias("expected_revenue"),
            )
            .withColumn("matches", F.col("total_revenue") == F.col("expected_revenue"))
        )
    return _union_all(frames)


def void_and_correction_audit(raw: DataFrame) -> DataFrame:
    """Per store and order month: lines, void lines (complete lines with zero
    or negative quantity), the revenue they move, and corrected keys (order
    lines re-sent with a different quantity).

    A re-sent line keeps its order time, so it falls in the month of its
    original and both levels group by the same keys.  Quantities are compared as
    numbers however they are written, so ``1.0`` sent again as ``2`` is a correction and
    ``1.0`` sent again as ``1`` is none.
    """
    complete = F.lit(True)
    for c in COMPLETE_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    void = complete & (F.col("qty") <= 0)
    sent = lenient_number("item_quantity").alias("sent_quantity")
    lines = silver_order_items(raw, keep=[sent]).withColumn("month", F.trunc("order_date", "month"))
    base = lines.groupBy("location_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(void).alias("void_lines"),
        money_total(F.when(void, F.col("price") * F.col("qty"))).alias("void_revenue"),
    )
    keyed = lines.where(F.col("order_id").isNotNull() & F.col("line_id").isNotNull())
    corrected = (
        keyed.groupBy("location_id", "month", "order_id", "line_id")
        .agg(F.count_distinct("sent_quantity").alias("quantities"))
        .groupBy(F.col("location_id").alias("_location"), F.col("month").alias("_month"))
        .agg(F.count_if(F.col("quantities") > 1).alias("corrected_keys"))
    )
    on = F.col("location_id").eqNullSafe(F.col("_location")) & F.col("month").eqNullSafe(F.col("_month"))
    return base.join(corrected, on, "left").select(
        "location_id",
        "month",
        "lines",
        "void_lines",
        "void_revenue",
        F.coalesce(F.col("corrected_keys"), F.lit(0)).alias("corrected_keys"),
    )
