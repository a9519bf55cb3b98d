"""Standard spellings against a count of all spellings."""

import random
import re
from collections import Counter, defaultdict

from tillflow.operators.spellings import replaced_spellings, standardize_names

SCHEMA = "line int, brand string, category string, item_name string"


def test_most_frequent_spelling_wins(spark):
    rng = random.Random(6)
    spellings = ["Café  Noir", "café noir", "CAFÉ NOIR", "Cafe Noir", " cafe noir", "Éclair", "éclair", "Pie", "pie", "Pie!", "", " ", "  ", None]
    rows = [(i, *(rng.choice(spellings) for _ in range(3))) for i in range(500)] + [(500, "tie", None, "b"), (501, "TIE", None, "B")] * 2
    lines = spark.createDataFrame(rows, SCHEMA)
    name = lambda text: re.sub(" +", " ", text.lower())
    standard = []
    for column in (1, 2, 3):
        groups = defaultdict(list)
        for spelling, count in Counter(r[column] for r in rows if r[column] is not None).items():
            groups[name(spelling)].append((-count, spelling))
        standard.append({spelling: min(group)[1] for group in groups.values() for _, spelling in group} | {None: None})
    replaced = replaced_spellings(lines)
    found = standardize_names(lines, replaced)
    expected = [(r[0], *(own[value] for own, value in zip(standard, r[1:]))) for r in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert found.columns == lines.columns and replaced_spellings(found).isEmpty()
    counts = {(r.column, r.spelling): r.lines for r in replaced.collect()}
    assert counts["brand", "tie"] == 2 and ("brand", "TIE") not in counts


def test_empty_table(spark):
    lines = spark.createDataFrame([], SCHEMA)
    assert standardize_names(lines, replaced_spellings(lines)).collect() == []
