"""People behind ids, and the retention of their ids, against a plain search.  All ids are made up for the test."""

import random
from collections import Counter, defaultdict

from tillflow.operators.conform import silver_order_items
from tillflow.operators.identities import linked_identities
from tillflow.plans import jobs, retention
from tillflow.sources.raw import RAW_ARRIVALS, RAW_LINE_SCHEMA, RAW_LINES, read_raw


def people(pairs):
    """{(type, id): person} by following links from each id."""
    near = defaultdict(set)
    for customer, card in pairs:
        ids = [i for i in (("customer", customer), ("card", card)) if i[1] is not None]
        for i in ids:
            near[i].update(ids)
    person = {}
    for start in sorted(near, key=lambda i: (i[0] == "card", i[1].encode())):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in person:
                person[i] = ":".join(start)
                todo.extend(near[i])
    return person


def found(identities):
    rows = identities.collect()
    assert len({(r.id_type, r.id) for r in rows}) == len(rows)
    return {(r.id_type, r.id): r.person_id for r in rows}


def test_chains_of_any_length_are_one_person(spark):
    rng = random.Random(3)
    some = lambda: rng.choice([None, "7", "07", "é", "a", "A", *map(str, range(90))])
    chain = [(f"c{i}", f"k{i + d}") for i in range(40) for d in (0, 1)]
    pairs = [(some(), some()) for _ in range(70)] + chain + [("hub", f"h{i}") for i in range(50)] + [(None, None), (None, "lone")] * 2
    lines = spark.createDataFrame(pairs, "customer_id string, loyalty_id string").repartition(3)
    assert found(linked_identities(lines)) == people(pairs)
    assert found(linked_identities(lines.limit(0))) == {}


def test_stored_lines_carry_their_person(spark, roots, tmp_path):
    for data in ("odd", "sf0.01"):
        out = f"{tmp_path}/{data}"
        identities = found(jobs.link_customers(spark, roots[data], out))
        lines = silver_order_items(read_raw(spark, roots[data], RAW_LINES)).select("customer_id", "loyalty_id", "line_id").collect()
        assert identities == people({(r.customer_id, r.loyalty_id) for r in lines})
        person = lambda r: identities.get(("customer", r.customer_id) if r.customer_id is not None else ("card", r.loyalty_id))
        written = spark.read.parquet(f"{out}/order_items").select("customer_id", "loyalty_id", "line_id", "person_id").collect()
        assert Counter(map(tuple, written)) == Counter((*r, person(r)) for r in lines)


def line(day, user, card, price="1.00"):
    return ("North", " R1", day and f"{day}T10:00:00Z", "O1", user, card, "true", "USD", "L1", "Drinks", " Tea ", price, "1")


def test_lapsed_people_lose_all_their_ids(spark, tmp_path):
    root, store = str(tmp_path / "landed"), str(tmp_path / "store")
    lines = [
        line("2022-01-01", "old", "k1"),
        line("2022-05-01", " ", " k1 "),  # the same person by card; the blank id goes too
        line(None, "old", None),
        line("2022-01-01", "back", "k2"),
        line("2024-01-01", None, "k2", "$3"),  # still a customer, by card
        line("2023-01-01", "exactly 365 days", None),
        line("2022-12-31", "366 days", ""),
        line(None, "undated", None),
        line("2020-01-01", None, " "),
    ] * 2
    arrivals = [line("2024-02-01", "old", "k2"), line("2024-02-01", "back", "k1"), line("2024-02-01", "new", None)]
    spark.createDataFrame(lines, RAW_LINE_SCHEMA).write.parquet(f"{root}/{RAW_LINES}.parquet")
    spark.createDataFrame(arrivals, RAW_LINE_SCHEMA).selectExpr("7L AS arrival_id", "*").write.parquet(f"{root}/{RAW_ARRIVALS}.parquet")
    hidden = lambda row: (*row[:4], None, None, *row[6:])
    gone = [0, 1, 2, 6]
    expected = Counter(hidden(r) if i % 9 in gone else r for i, r in enumerate(lines))

    report = retention.anonymize_lapsed_customers(spark, root, store).first()
    assert (report.people, report.lines, report.arrivals, len(report.replaced)) == (2, 8, 2, 2)
    stored = retention.read_table(spark, root, store, RAW_LINES)
    assert Counter(map(tuple, stored.collect())) == expected and stored.columns == RAW_LINE_SCHEMA.names
    ids = retention.read_table(spark, root, store, RAW_ARRIVALS).select("arrival_id", "user_id", "printed_card_number")
    assert sorted(map(tuple, ids.collect()), key=str) == [(7, "back", None), (7, "new", None), (7, None, "k2")]

    assert retention.anonymize_lapsed_customers(spark, root, store).first().people == 0
    assert Counter(map(tuple, retention.read_table(spark, root, store, RAW_LINES).collect())) == expected


def test_status_at_order_follows_the_history(spark, roots, tmp_path):
    history = jobs.write_status_history(spark, roots["odd"], str(tmp_path)).collect()
    spans = defaultdict(list)
    for r in history:
        spans[r.customer_id].append(r)

    def held(line):
        at = [s for s in spans[line.customer_id] if line.order_ts and s.valid_from <= line.order_ts and (s.valid_to is None or line.order_ts < s.valid_to)]
        return (at[0].loyalty_id, at[0].loyalty_status) if at else (None, None)

    lines = silver_order_items(read_raw(spark, roots["odd"], RAW_LINES))
    written = spark.read.parquet(f"{tmp_path}/order_items").select(*lines.columns, "valid_loyalty_id", "valid_loyalty_status")
    assert Counter(map(tuple, written.collect())) == Counter((*r, *held(r)) for r in lines.collect())
