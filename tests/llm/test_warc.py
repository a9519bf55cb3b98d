"""Archives: round trip, revisits, other readers, and damage.  All pages are made up for the test."""

import base64
import gzip
import hashlib
import random
from collections import defaultdict

import pytest

from tillflow.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest int"


def round_trip(spark, rows, folder, least=0):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    warc.write_archives(pages, str(folder), least)
    found = warc.read_archives(spark, str(folder)).collect()
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found), key=str)


def expected(rows, least=0):
    groups = defaultdict(list)
    for page, _, html in rows:
        groups[html or ""].append(page)
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        largest = max(groups[html or ""])
        again = page != largest and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, len(data), digest, "revisit" if again else "response", largest if again else None, None if again else data))
    return sorted(out, key=str)


def pages():
    rng = random.Random(7)
    bodies = [None, "", "short", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "\0\0", "x" * 3_000_000] + ["".join(chr(rng.randrange(1, 0x800)) for _ in range(300)) for _ in range(20)]
    return [(i, rng.choice([None, "http://a.example/x y\r\nEvil: 1", "http://b.example/é"]), rng.choice(bodies)) for i in range(200)]


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip(spark, tmp_path, monkeypatch, least):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    assert round_trip(spark, pages(), tmp_path / "out", least) == expected(pages(), least)


def test_gzip_reads_the_files(spark, tmp_path):
    round_trip(spark, pages(), tmp_path / "out")
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "out").glob("part-*"))
    assert text.count(b"WARC-Record-ID: <urn:page:") == 200


def test_missing_and_repeated_ids_and_empty_table(spark, tmp_path):
    rows = [(5, None, "same"), (5, None, "same"), (3, None, "same"), (None, None, "same"), (None, None, "alone")]
    found = round_trip(spark, rows, tmp_path / "a")
    assert sorted((str(r[0]), r[3], r[4]) for r in found) == [("3", "revisit", 5), ("5", "response", None), ("5", "response", None), ("None", "response", None), ("None", "response", None)]
    assert round_trip(spark, [], tmp_path / "b") == []


def test_damage_is_reported():
    record = warc.page_record(1, "http://a.example", b"payload " * 50, None, "2020-01-01T00:00:00Z")
    assert len(list(warc.read_members(iter([record[:9], record[9:] + record, b"\0"])))) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_members(iter([record[:-12]])))
    plain = gzip.decompress(record)
    for changed in (plain.replace(b"payload payload", b"payloax payload"), plain[:-1]):
        with pytest.raises(ValueError, match="match|bytes"):
            list(warc.read_members(iter([gzip.compress(changed)])))
