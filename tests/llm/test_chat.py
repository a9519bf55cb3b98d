"""Layouts, and round trips of formatted chats.  All chats are made up for the test."""

import json
import random

from tillflow.llm.chat import canonical_turns, chats_from_rows, escape, format_chats, read_chat, read_formatted_chats, unescape, write_chat

PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "[ROLE ", "[/ROLE]", "[ANSWER] ", "\\", "[\\INST]", "<\\\\/s>", " ", "\n", "ok", "é", "🙂", "[", "<", "INST]", "/s>", "3 "]


def test_any_text_comes_back():
    rng = random.Random(1)
    text = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
    for _ in range(5000):
        turns = [(rng.choice(["user", "assistant", "system", "", text()]), text()) for _ in range(rng.randrange(5))]
        formatted, spans = write_chat(turns)
        assert read_chat(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]
        assert all("[INST]" not in escape(said) and "</s>" not in escape(said) for _, said in turns)


def test_layouts(spark):
    records = {
        1: {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]},
        2: {"conversations": [{"from": "human", "value": "a"}]},
        3: {"prompt": "p", "completion": "c"},
        4: {"response": "r", "prompt": "p"},
        5: {"system": "s", "prompt": "p", "response": "r"},
        6: {"instruction": "i", "input": "n", "output": "o"},
        7: {"something": "else"},
        8: {"turns": [{"text": "t", "role": None}]},
        9: {"instruction": "12", "output": 5},
    }
    rows = [(i, json.dumps(r), 0) for i, r in records.items()] + [(10, "{broken", 0), (11, None, 0), (12, "", 0)]
    chats = spark.createDataFrame(rows, "id long, record string, turns_before int")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(chats, "record").collect()}
    assert found == {
        1: [("user", "a"), ("assistant", "")], 2: [("human", "a")], 3: [("user", "p"), ("assistant", "c")], 4: [("user", "p"), ("assistant", "r")],
        5: [("system", "s"), ("user", "p"), ("assistant", "r")], 6: [("user", "i"), ("user", "n"), ("assistant", "o")], 7: None, 8: [("", "t")],
        9: [("user", "12"), ("assistant", "5")], 10: None, 11: None, 12: None,
    }


def test_rows_by_turn(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", None), (2, 0, None, "x"), (None, 0, "user", "no id"), (3, 0, "user", "same"), (3, 0, "user", "same"), (4, None, "assistant", "word " * 99_999)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, record string").repartition(3)

    def result(table):
        formatted = format_chats(canonical_turns(chats_from_rows(table), "record"), "conv_id")
        return {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in read_formatted_chats(formatted, "conv_id").collect()}

    assert result(table) == {
        1: ([("user", ""), ("assistant", "b </s>")], "b </s>"), 2: ([("", "x")], ""), None: ([("user", "no id")], ""),
        3: ([("user", "same"), ("user", "same")], ""), 4: ([("assistant", "word " * 99_999)], "word " * 99_999),
    }
    assert result(table.limit(0)) == {}


def test_very_long_turns_and_unreadable_records(spark):
    size = 20_000_001
    rows = spark.range(0, 1, 1, 1).selectExpr("id conv_id", "0L turn", "'assistant' role", f"repeat(char(97 + id), {size}) text")
    as_rows = canonical_turns(chats_from_rows(rows), "record")
    as_json = canonical_turns(rows.selectExpr("conv_id", "to_json(struct('p' prompt, text completion)) record"), "record")
    for chats, n_turns in ((as_rows, 1), (as_json, 2)):
        found = read_formatted_chats(format_chats(chats, "conv_id"), "conv_id").selectExpr("size(turns) n", "length(loss_text) chars").collect()
        assert [tuple(r) for r in found] == [(n_turns, size)]
    odd = spark.createDataFrame([(1, "{broken"), (2, '{"messages": []}'), (3, '{"turns": [{"role": "user", "text": "a"}]}')], "id long, record string")
    formatted = format_chats(canonical_turns(odd, "record"), "id")
    assert {r.id: r.formatted for r in formatted.collect()} == {1: None, 2: None, 3: "[INST] a [/INST]\n"}
    assert {r.id: r.turns and len(r.turns) for r in read_formatted_chats(formatted, "id").collect()} == {1: None, 2: None, 3: 1}


def test_fields_of_structured_turns_are_taken_by_name(spark):
    chats = spark.createDataFrame([(1, [("hello", 3, "user"), (None, 4, None)]), (2, []), (3, None)], "id long, record array<struct<text: string, turn: int, role: string>>")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(chats, "record").collect()}
    assert found == {1: [("user", "hello"), ("", "")], 2: [], 3: None}
