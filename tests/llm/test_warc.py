import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from policyflow.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def expected(pages, least=0):
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    out = {}
    for i, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= least and first[html or ""] != i
        out[f"urn:page:{i}"] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                "revisit" if again else "response",
                                f"urn:page:{first[html or '']}" if again else None, None if again else data)
    return out


def collected(df):
    return {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                          None if r.payload is None else bytes(r.payload)) for r in df.collect()}


@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 25])
def test_round_trip_in_any_ranges(spark, table, tmp_dir, split_bytes):
    pages = [(i, f"http://x.example/{i}", f"<p>page {i % 30} é</p>" * (i % 7)) for i in range(90)]
    # Payloads made up to look like archive members and record headers inside records.
    member = gzip.compress(b"WARC/1.1\r\n\r\n").decode("latin-1")
    pages += [(200, None, None), (201, "bad url\r\nX: y", ""), (202, "u", "WARC/1.1\r\n\r\nbody\r\n\r\n" + member)]
    files = write_archives(table(pages, SCHEMA), tmp_dir)
    assert collected(read_archives(spark, files, split_bytes)) == expected(pages)


def test_each_range_has_a_task_of_its_own(spark, table, tmp_dir):
    pages = [(i, f"http://x.example/{i}", str(i) * 50) for i in range(40)]
    files = write_archives(table(pages, SCHEMA, 1), tmp_dir)
    records = read_archives(spark, files, 1000)
    tasks = records.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > files.first().bytes // 1000 // 2


def test_small_payloads_can_stay_responses(spark, table, tmp_dir):
    pages = [(1, "a", "x" * 9), (2, "b", "x" * 9), (3, "c", "x" * 20), (4, "d", "x" * 20)]
    files = write_archives(table(pages, SCHEMA), tmp_dir, min_revisit_bytes=10)
    assert collected(read_archives(spark, files)) == expected(pages, 10)


def test_files_are_ordinary_gzip(table, tmp_dir):
    files = write_archives(table([(1, "http://a.example/", "hello")], SCHEMA), tmp_dir).collect()
    text = gzip.open(files[0].path.removeprefix("file:")).read().decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith("\r\n\r\nhello\r\n\r\n")


def test_odd_tables(spark, table, tmp_dir):
    assert read_archives(spark, write_archives(table([], SCHEMA), tmp_dir)).count() == 0
    rows = [(1, "u", "same", "x", 1), (1, "u", "same", "x", 1), (None, None, "same", None, None), (2, "u", "same", None, 2)]
    files = write_archives(table(rows, SCHEMA + ", sha1 string, id int"), tmp_dir)
    got = sorted((r.record_id, r.record_type) for r in read_archives(spark, files).collect())
    assert got == [("urn:page:1", "response"), ("urn:page:1", "response"), ("urn:page:2", "revisit"), ("urn:page:None", "response")]
