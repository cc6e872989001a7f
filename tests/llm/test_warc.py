"""Archives written and read back, with magics inside payloads and files split over tasks."""

import base64
import hashlib
import random

import pytest

from pyspark.sql import functions as F

from shelfwise.llm.warc import END, MAGIC, VERSION, archived_pages, header_field, read_archive, write_archive


def nested(i):
    magic = MAGIC + VERSION
    return f"{magic}WARC-Type: response\r\nContent-Length: 5\r\n\r\ninner{END}{magic}junk {i}"


def pages():
    rng = random.Random(6)
    rows = [(i, f"http://x.example/{i}", "p%d é " % i * rng.randrange(1, 400)) for i in range(60)]
    rows += [(100 + i, None, nested(i) * rng.randrange(1, 30)) for i in range(30)]
    rows += [(200, "u\r\nv", MAGIC + VERSION), (201, "u", MAGIC + VERSION), (207, "u", MAGIC), (202, "u", None), (203, "u", ""), (204, "u", rows[0][2]),
             (None, "u", rows[0][2]), (205, "u", END), (206, "u", "x" * 300000)]
    return rows


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def expected(rows):
    groups = {}
    for key, _, html in rows:
        groups.setdefault(html or "", []).append(key)
    out = []
    for key, _, html in rows:
        data = (html or "").encode()
        best = max(k for k in groups[html or ""] if k is not None)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((key, len(data), digest, *(("response", None) if key == best else ("revisit", best))))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path, small_parts):
    df = spark.createDataFrame(pages(), "page_id long, url string, html string")
    df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str) == expected(pages())


def test_payload_bytes_survive(spark, tmp_path, small_parts):
    df = spark.createDataFrame(pages()[:96], "page_id long, url string, html string")
    write_archive(df.coalesce(1), str(tmp_path / "a"), "page_id", "url", "html")
    got = read_archive(spark, str(tmp_path / "a")).where(header_field("WARC-Type") == "response")
    want = {(r[2] or "").encode() for r in pages()[:96]}
    assert {bytes(r.payload) for r in got.collect()} == want


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(df, str(tmp_path / "a"), "page_id", "url", "html")
    assert read_archive(spark, str(tmp_path / "a")).count() == 0


def test_archives_of_both_versions(spark, tmp_path):
    record = "WARC/{}\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}" + END
    bodies = ["one", "WARC/1.0\r\nno header", "", "WARC/1.2"]
    (tmp_path / "a").mkdir()
    for version in ("1.0", "1.1"):
        text = "".join(record.format(version, len(b), b) for b in bodies)
        (tmp_path / "a" / version).write_bytes(text.encode())
    got = read_archive(spark, str(tmp_path / "a")).collect()
    assert sorted(bytes(r.payload).decode() for r in got) == sorted(bodies * 2)
    assert {r.header for r in got} == {f"WARC-Type: response\r\nContent-Length: {len(b)}" for b in bodies}


def test_mandatory_fields(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "a", "2024-05-06 07:08:09"), (2, "u", "a", None)],
                               "page_id long, url string, html string, at string")
    write_archive(df, str(tmp_path / "a"), "page_id", "url", "html", captured=F.to_timestamp("at"))
    fields = [header_field(f) for f in ("WARC-Record-ID", "WARC-Type", "Content-Length", "WARC-Date")]
    first, second = sorted(read_archive(spark, str(tmp_path / "a")).select(*fields).collect())
    utc = df.select(F.date_format(F.to_utc_timestamp(F.to_timestamp("at"), F.current_timezone()),
                                  "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    assert tuple(first) == ("<urn:page:1>", "revisit", "0", utc)
    assert None not in tuple(second) and len(second[3]) == len(utc)
