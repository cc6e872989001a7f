"""WARC archives: writing them, and reading them back in parallel.

:func:`write_archive` writes one record per page through Spark's text writer,
whose line separator is the blank line that ends a WARC record.

:func:`read_archive` splits archives of any size over tasks.  A task sees its
part of a file as chunks between record magics (``WARC/1.``, for versions 1.0
and 1.1), but payloads may hold that magic too, even whole archives.  So a chunk is only
a candidate: its header claims a length and thereby a successor.  Following
successors from the first byte of a file reaches its records and nothing else.
Each task contracts the chains inside its part to one jump per candidate, the
jumps between parts are doubled until nothing new is reached (pointer jumping),
and chunks that no chain reaches go back into the payload they came from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.session import scratch_path, stored

MAGIC = "WARC/1."
VERSION = "1\r\n"  # the rest of the first line: records are written as 1.1
VERSIONS = b"0\r\n", b"1\r\n"
END = "\r\n\r\n"
_STEP = len(MAGIC)


def base32_sha1(data: Column) -> Column:
    """The upper-case base-32 SHA-1 of a binary column; five hex digits make four characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, key: str, url: str, payload: str, min_bytes: int = 0,
                  captured: Column | None = None) -> None:
    """Write a record for every row of ``pages`` under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest key is a response; the others revisit it and carry no payload.
    A null payload is empty, a null URL is left out, a null key is never the
    largest, and rows that share the largest key are all responses.  ``captured``
    is the time at which a page was fetched; the time of writing stands in for
    a missing one.
    """
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(url, r"[\r\n]", "").alias("url"),
                        tx.text_bytes(payload).alias("body"),
                        F.coalesce(*([] if captured is None else [captured]), F.current_timestamp()).alias("captured"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body")))
    copies = (rows.where(F.octet_length("body") >= min_bytes)
              .groupBy(F.col("digest").alias("copied")).agg(F.max("key").alias("kept"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    # Stored first: its true size decides whether the payloads need a shuffle to meet it.
    named = rows.join(stored(copies, "warc-copies"), F.col("digest") == F.col("copied"), "left")
    revisit = F.col("kept").isNotNull() & ~F.col("key").eqNullSafe(F.col("kept"))
    sent = F.when(revisit, F.lit("")).otherwise(F.col("body").cast("string"))

    def field(label: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{label}: "), value, F.lit("\r\n")), F.lit(""))

    def name(value: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(value).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC + VERSION),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name("key")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, name("kept"))),
        field("WARC-Profile", F.when(
            revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("X-Payload-Length", F.octet_length("body").cast("string")),
        field("Content-Length", F.octet_length(sent).cast("string")),
        F.lit("\r\n"), sent)
    named.select(record.alias("value")).write.option("lineSep", END).text(path)


def _claim(chunk: bytes) -> int | None:
    """Bytes from a chunk's start to the start of the next record's, if the chunk begins with a header."""
    end = chunk.find(b"\r\n\r\n") if chunk.startswith(VERSIONS) else -1
    for line in chunk[:max(end, 0)].split(b"\r\n"):
        label, _, value = line.partition(b":")
        if label.strip().lower() == b"content-length" and value.strip().isdigit():
            return end + 4 + int(value) + len(END) + _STEP
    return None


def _contract(part: list[tuple[int, int, int | None]]) -> list[int | None]:
    """For each ``(place, size, next)`` of a part, where its chain of successors leaves the part."""
    exits: dict[int, int | None] = {}
    for place, _, after in reversed(part):
        exits[place] = exits.get(after, after)
    return [exits[place] for place, _, _ in part]


def _candidates(chunks: DataFrame) -> DataFrame:
    """``file, part, place, size, next, exit`` of every chunk; offsets count from the part's first chunk."""
    names = ["file", "part", "place", "size", "next", "exit"]
    kinds = [pa.string(), *[pa.int64()] * 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found, place = None, [], 0

        def close() -> pa.RecordBatch:
            columns = [[now[0]] * len(found), [now[1]] * len(found), *zip(*found), _contract(found)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for file, part, chunk in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if (file, part) != now:
                    if found:
                        yield close()
                    now, found, place = (file, part), [], 0
                data = chunk.as_buffer().to_pybytes()
                claim = _claim(data)
                if part == 0 and place == 0 and not data:
                    claim = _STEP  # a file that begins with the magic leads to its first record
                found.append((place, len(data) + _STEP, claim and place + claim))
                place += len(data) + _STEP
        if found:
            yield close()

    return chunks.mapInArrow(run, "file string, part long, place long, size long, next long, exit long")


def _entries(jumps: DataFrame) -> DataFrame:
    """``file, at`` of all places that the chain from a file's first byte visits between parts."""
    reached = jumps.where(F.col("at") == 0).select("file", "at").checkpoint()
    count = reached.count()
    while count:
        ahead = jumps.select(F.col("file").alias("f"), F.col("at").alias("from"), F.col("exit").alias("to"))
        onto = [F.col("file") == F.col("f"), F.col("at") == F.col("from")]
        wider = reached.union(reached.join(ahead, onto).where(F.col("to").isNotNull()).select("file", "to")).distinct()
        reached, before = wider.checkpoint(), count
        count = reached.count()
        if count == before:
            break
        jumps = (jumps.join(ahead, [F.col("file") == F.col("f"), F.col("exit") == F.col("from")], "left")
                 .select("file", "at", F.coalesce("to", "exit").alias("exit")).checkpoint())
    return reached


def _visited(heads: DataFrame, entries: DataFrame) -> DataFrame:
    """``heads`` with ``real``: whether the chain from the file's first byte visits the chunk."""
    entered = heads.join(entries.withColumn("entry", F.lit(True)), ["file", "at"], "left")

    def walk(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        due, real = None, []
        for at, after, entry in zip(*(group.column(c).to_pylist() for c in ("at", "next", "entry"))):
            real.append(bool(entry) or at == due)
            due = after if real[-1] else due
        return group.drop_columns(["entry"]).append_column("real", pa.array(real))

    return (entered.select("file", "part", "at", "size", "next", "entry").groupBy("file", "part")
            .applyInArrow(walk, "file string, part long, at long, size long, next long, real boolean"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for every record of the uncompressed archives under ``path``.

    ``header`` is the text of the header fields and ``payload`` the content
    bytes.  A broken record ends its file: nothing after it can be trusted.
    An archive without records gives an empty result.
    """
    chunks = (spark.read.option("lineSep", MAGIC).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                      F.col("value").cast("binary").alias("chunk")))
    found = stored(_candidates(chunks), "warc-candidates")
    parts = found.groupBy("file", "part").agg(F.max(F.col("place") + F.col("size")).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(parts.select("file", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base")),
                   "warc-parts")
    heads = found.join(bases, ["file", "part"]).select(
        "file", "part", (F.col("base") + F.col("place")).alias("at"), "size",
        (F.col("base") + F.col("next")).alias("next"), (F.col("base") + F.col("exit")).alias("exit"))
    visited = stored(_visited(heads, _entries(heads.select("file", "at", "exit"))), "warc-visited")

    # Nearly every chunk is a whole record.  The others are few, unless payloads are archives themselves.
    so_far = Window.partitionBy("file").orderBy("at")
    last = F.max(F.when(F.col("real"), F.struct("at", "next"))).over(so_far)
    split = stored(visited.withColumn("owner", last)
                   .where(~F.col("real") | F.col("next").isNull() | (F.col("next") != F.col("at") + F.col("size")))
                   .select(F.col("file").alias("in_file"), F.col("at").alias("split_at"),
                           F.when(F.col("at") < F.col("owner.next"), F.col("owner.at")).alias("owner")), "warc-split")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at = None, 0
        for batch in batches:
            places = []
            for file, part, chunk in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                now, at = (file, part), at if (file, part) == now else 0
                places.append(at)
                at += len(chunk.as_buffer()) + _STEP
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                             ["file", "part", "chunk", "place"])

    placed = (chunks.mapInArrow(place, "file string, part long, chunk binary, place long")
              .join(bases, ["file", "part"]).withColumn("at", F.col("base") + F.col("place"))
              .join(split, (F.col("file") == F.col("in_file")) & (F.col("at") == F.col("split_at")), "left"))
    whole = placed.where(F.col("split_at").isNull()).select("chunk")
    pieces = (placed.where(F.col("owner").isNotNull() & (F.col("owner") > 0)).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("at", "chunk"))).alias("all"))
              .select(F.array_join(F.transform("all", lambda p: p["chunk"].cast("string")), MAGIC)
                      .cast("binary").alias("chunk")))
    head = F.substring(F.substring_index(F.col("chunk").cast("string"), END, 1), len(VERSION) + 1, 2**31 - 1)
    rest = F.expr(f"substring(chunk, octet_length(header) + {len(VERSION) + len(END) + 1})")
    size = f"cast({_field_sql('Content-Length')} as int)"
    return (whole.where(F.octet_length("chunk") > 0).union(pieces).withColumn("header", head).withColumn("rest", rest)
            .select("header", F.expr(f"substring(rest, 1, {size})").alias("payload")))


def _field_sql(label: str) -> str:
    return rf"regexp_extract(header, '(?im)^{label}:[ \\t]*([^\\r\\n]*)', 1)"


def header_field(label: str) -> Column:
    """The value of a header field, null where it is missing."""
    return F.expr(f"nullif({_field_sql(label)}, '')")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record tells, after writing all pages to archives and reading those back."""
    path = scratch_path(spark, "warc")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), path, "page_id", "url", "html")
    records = read_archive(spark, path)
    page = lambda label: F.regexp_extract(header_field(label), r"(-?\d+)>$", 1)
    revisit = header_field("WARC-Type") == "revisit"
    return records.select(
        page("WARC-Record-ID").try_cast("long").alias("page_id"),
        F.when(revisit, header_field("X-Payload-Length").cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring(header_field("WARC-Payload-Digest"), 6, 32))
        .otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").try_cast("long").alias("refers_to"))
