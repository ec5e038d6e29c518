"""Archives written and read again, also where payloads look like archives themselves."""

import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from filmscope.llm import warc

#: A record made up for the tests, to stand inside other payloads.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:3>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def payloads():
    draw = random.Random(2)
    common = "the same long page " * 80
    found = {1: None, 2: "", 3: "short", 4: "short", 5: common, 6: common, 9: common, 10: "x" * 999, 11: "x" * 999}
    found |= {20: "\r\n\r\n" + RECORD * 3, 21: RECORD, 22: "\r\n\r\nWARC/1.", 23: "ends so\r\n", 24: "\r\n" * 40, 25: "é漢\U0001f600" * 500}
    parts = ["\r\n", "\r\n\r\n", "WARC/1.", "1\r\n", RECORD, "Content-Length: 7", "word ", "\n", "\r"]
    found |= {i: "".join(draw.choices(parts, k=draw.randint(1, 40))) for i in range(100, 300)}
    return found


@pytest.mark.parametrize("block", ["128m", "3000"])
def test_pages_come_back_and_repeats_refer_to_the_last(spark, tmp_dir, block):
    pages = payloads()
    urls = {1: None, 2: "http://a.example/\r\n\r\nWARC/1.1\r\n"}
    rows = [(i, urls.get(i, f"http://a.example/{i}"), text, "x") for i, text in pages.items()]
    df = spark.createDataFrame(rows, "id long, url string, payload string, digest string").repartition(3)
    warc.write_archives(df, f"{tmp_dir}/archives")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_dir}/archives").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(found) == {f"<urn:page:{i}>" for i in pages}
    repeats = {i: max(j for j in pages if pages[j] == text) for i, text in pages.items() if len((text or "").encode()) >= 1000}
    for i, text in pages.items():
        r, text = found[f"<urn:page:{i}>"], (text or "").encode()
        assert r["digest"] == "sha1:" + hashlib.sha1(text).hexdigest()
        if repeats.get(i, i) != i:
            assert (r["type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{repeats[i]}>", b"")
        else:
            assert (r["type"], r["refers_to"], bytes(r["payload"])) == ("response", None, text), i
    assert found["<urn:page:2>"]["url"] == "http://a.example/%0D%0A%0D%0AWARC/1.1%0D%0A"


def test_compressed_and_damaged_archives(spark, tmp_dir):
    """Each record compressed for itself, as crawlers do, with bytes that are no UTF-8, and one record cut short."""
    record = lambda i, body: b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(body), body)
    bodies = [b"\xff\xfe\x00", b"", b"\r\n\r\nWARC/1.0\r\n\r\n"]
    with open(os.path.join(tmp_dir, "a.warc.gz"), "wb") as out:
        out.write(b"".join(gzip.compress(record(i, body)) for i, body in enumerate(bodies)))
    with open(os.path.join(tmp_dir, "b.warc"), "wb") as out:
        out.write(record(10, b"fine") + record(11, b"cut")[:-6] + b"\r\n\r\n" + record(12, b"unknown"))
    found = {r["record_id"]: bytes(r["payload"]) for r in warc.read_archives(spark, tmp_dir).collect()}
    assert {i: found.pop(f"<urn:x:{i}>") for i in range(3)} == dict(enumerate(bodies))
    assert found.pop("<urn:x:10>") == b"fine" and "<urn:x:12>" not in found


def test_no_pages_give_no_records(spark, tmp_dir):
    none = spark.createDataFrame([], "id long, url string, payload string")
    warc.write_archives(none, f"{tmp_dir}/archives")
    assert warc.read_archives(spark, f"{tmp_dir}/archives").select(F.col("payload")).count() == 0
