"""Customer ids and loyalty cards that belong to one person.

A guest order may carry only a card, and some people have several accounts.  A customer id and
a card on one line belong to one person, and so do all ids linked through others.  Ids are
compared as text, without the white space around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import clean_text
from tillflow.functions.scalars import fact
from tillflow.operators.components import components
from tillflow.session import cut_lineage


def linked_identities(lines: DataFrame) -> DataFrame:
    """(id_type, id, person_id): each customer id and card of ``lines`` (customer_id, loyalty_id) once.

    A person is named by their smallest customer id or, without one, by their smallest card.
    """

    def identity(card: bool, value: str) -> Column:  # in order: customer ids first, then by text
        return F.when(F.col(value).isNotNull(), F.struct(F.lit(card).alias("card"), F.col(value).alias("value")))

    def kind(identity: Column) -> Column:
        return F.when(identity["card"], "card").otherwise("customer")

    pairs = cut_lineage(lines.select(identity(False, "customer_id").alias("a"), identity(True, "loyalty_id").alias("b")).distinct())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    own, first = F.col("node"), F.coalesce("root", "node")
    return ids.join(components(pairs), "node", "left").select(
        kind(own).alias("id_type"), own["value"].alias("id"), F.concat(kind(first), F.lit(":"), first["value"]).alias("person_id")
    )


def with_person(rows: DataFrame, identities: DataFrame, customer: str | None = "customer_id", card: str | None = "loyalty_id") -> DataFrame:
    """``rows`` with the ``person_id`` of their customer id or, where there is none, of their card.

    Rows without an id get NULL.  They are spread by their content, so that the many guests
    don't meet in one task.
    """
    customer_id, card_id = (clean_text(F.lit(None).cast("string") if c is None else c) for c in (customer, card))
    keyed = rows.withColumns(
        {
            "_type": F.when(customer_id.isNotNull(), "customer").when(card_id.isNotNull(), "card"),
            "_id": F.coalesce(customer_id, card_id, F.xxhash64(*rows.columns).cast("string")),
        }
    )
    people = identities.select(F.col("id_type").alias("_type"), F.col("id").alias("_id"), "person_id")
    return keyed.join(people, ["_type", "_id"], "left").select(*rows.columns, "person_id")


def lapsed_identities(lines: DataFrame, days: int) -> DataFrame:
    """The :func:`linked_identities` of people whose last order date lies more than ``days`` before the latest of all.

    People without any order date have not lapsed.
    """
    latest = cut_lineage(lines.groupBy("customer_id", "loyalty_id").agg(F.max("order_date").alias("order_date")))
    as_of = fact(latest.agg(F.max("order_date")))
    identities = cut_lineage(linked_identities(latest))
    last = with_person(latest, identities).groupBy("person_id").agg(F.max("order_date").alias("last"))
    return identities.join(last.where(F.datediff(as_of, "last") > days), "person_id", "left_semi").select(*identities.columns)


def without_people(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Landed lines without the customer id and card of ``people``, and whether a line was ``anonymized``.

    ``people`` must come from these lines, so that both ids of a line belong to the same person.
    """
    found = with_person(lines, people, "user_id", "printed_card_number")
    theirs = F.col("person_id").isNotNull()
    return found.select(
        *[F.when(~theirs, F.col(c)).alias(c) if c in ("user_id", "printed_card_number") else c for c in lines.columns], theirs.alias("anonymized")
    )


def without_ids(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Like :func:`without_people` for lines that ``people`` were not linked by: each id goes or stays by itself."""
    marked = lines.withColumn("anonymized", F.lit(False))
    for column, kind in (("user_id", "customer"), ("printed_card_number", "card")):
        theirs = F.col("person_id").isNotNull()
        marked = with_person(marked, people, **{"customer": None, "card": None, kind: column}).withColumns(
            {column: F.when(~theirs, F.col(column)), "anonymized": F.col("anonymized") | theirs}
        ).drop("person_id")
    return marked
