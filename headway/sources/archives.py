"""Schedule zip archives: list members and read CSV members as typed tables.

Archives are read with Spark's ``binaryFile`` source, one row per archive,
and unzipped on executors inside ``mapInArrow``; the driver never sees archive
bytes. A member's deflate stream is read sequentially, but its text is cut
into chunks at record boundaries that are parsed by many tasks. Only the
named member is decompressed, and only the requested columns are kept.

CSV fields are parsed as text, bound to columns by header name (not
position), and cast afterwards, so ids keep leading zeros and GTFS clock
values past 24:00:00 stay intact. Only an empty field is null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.realtime import strict_cast
from headway.schemas import STATIC_MEMBERS
from headway.sinks.tables import replace_table

BATCH_ROWS = 50_000
CHUNK_BYTES = 16 * 1024 * 1024


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def archive_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive and member: ``archive_name`` (file name) and ``member`` as stored.

    Directories inside an archive are listed too. A file that is not a zip
    archive fails the job with its name in the message.
    """

    def list_members(batches):
        import io
        import posixpath
        import zipfile

        import pyarrow as pa

        for batch in batches:
            names, members = [], []
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile as exc:
                    raise ValueError(f"not a zip archive: {p}") from exc
                for info in archive.infolist():
                    names.append(posixpath.basename(p))
                    members.append(info.filename)
            yield pa.RecordBatch.from_pydict(
                {"archive_name": names, "member": members},
                schema=pa.schema([("archive_name", pa.string()), ("member", pa.string())]),
            )

    return _archives(spark, path).mapInArrow(list_members, "archive_name string, member string")


def member_columns(spark: SparkSession, path: str, member: str) -> list[str]:
    """Column names in the header of a CSV member, over all archives at ``path``, in order of first sight."""

    def headers(batches):
        import csv
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                archive = zipfile.ZipFile(io.BytesIO(content))
                if member not in archive.namelist():
                    raise KeyError(f"archive {p} has no member {member}")
                with archive.open(member) as raw:
                    line = raw.readline().decode("utf-8-sig").rstrip("\r\n")
                names = [name.strip() for name in next(csv.reader([line]), [])]
                yield pa.RecordBatch.from_pydict({"archive": [p] * len(names), "place": list(range(len(names))), "name": names})

    found = _archives(spark, path).mapInArrow(headers, "archive string, place bigint, name string")
    first = found.groupBy("name").agg(F.min(F.struct("archive", "place")).alias("at"))
    return [row["name"] for row in first.orderBy("at").collect()]


def archive_csv_scan(
    spark: SparkSession,
    path: str,
    member: str,
    schema: T.StructType | None = None,
    with_archive: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read CSV member ``member`` of the archive(s) at ``path`` into ``schema``.

    Without a schema, every column that a header names is read as text.
    Columns are bound by header name; a header may be in any order, start with
    a byte-order mark and use CRLF line ends; quoted fields may hold commas,
    quotes and line breaks. Columns of ``schema`` missing from the header are
    null. Values are cast strictly: text that does not fit a numeric column
    fails the job. A member missing from an archive fails the job with the
    archive and member named. ``with_archive`` adds ``archive_path``.

    Two stages keep a large member from being parsed by one task: the first
    decompresses the member (a deflate stream is sequential) and cuts its text
    into chunks of about ``chunk_bytes`` at line ends outside quoted fields
    (found by quote parity); the chunks are repartitioned and parsed in
    parallel by the second.
    """
    if schema is None:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in member_columns(spark, path, member)])
    wanted = [f.name for f in schema.fields]
    text_schema = T.StructType(
        [T.StructField("archive_path", T.StringType())] + [T.StructField(n, T.StringType()) for n in wanted]
    )
    rows_per_batch = BATCH_ROWS

    def cut(batches):
        import io
        import zipfile

        import pyarrow as pa

        out_schema = pa.schema(
            [("archive_path", pa.string()), ("chunk", pa.int64()), ("header", pa.string()), ("body", pa.binary())]
        )

        def boundary(buf):
            # Last line end with an even number of quotes before it: a record boundary.
            end = buf.rfind(b"\n")
            quotes = buf.count(b'"', 0, end) if end >= 0 else 0
            while end >= 0 and quotes % 2:
                prev = buf.rfind(b"\n", 0, end)
                quotes -= buf.count(b'"', prev + 1 if prev >= 0 else 0, end)
                end = prev
            return end

        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                archive = zipfile.ZipFile(io.BytesIO(content))
                if member not in archive.namelist():
                    raise KeyError(f"archive {p} has no member {member}")
                with archive.open(member) as raw:
                    header = raw.readline().decode("utf-8-sig").rstrip("\r\n")
                    carry = b""
                    n = 0
                    while True:
                        block = raw.read(chunk_bytes)
                        buf = carry + block
                        if not block:
                            if buf.strip():
                                yield pa.RecordBatch.from_pydict(
                                    {"archive_path": [p], "chunk": [n], "header": [header], "body": [buf]}, schema=out_schema
                                )
                            break
                        end = boundary(buf)
                        if end < 0:
                            carry = buf
                            continue
                        yield pa.RecordBatch.from_pydict(
                            {"archive_path": [p], "chunk": [n], "header": [header], "body": [buf[: end + 1]]},
                            schema=out_schema,
                        )
                        n += 1
                        carry = buf[end + 1 :]

    def parse(batches):
        import csv
        import io

        import pyarrow as pa

        arrow_schema = pa.schema([(f, pa.string()) for f in ["archive_path", *wanted]])

        def emit(p, columns):
            data = {"archive_path": [p] * len(columns[0])}
            data.update(zip(wanted, columns))
            return pa.RecordBatch.from_pydict(data, schema=arrow_schema)

        for batch in batches:
            cols = zip(batch.column("archive_path").to_pylist(), batch.column("header").to_pylist(), batch.column("body").to_pylist())
            for p, header, body in cols:
                names = next(csv.reader([header]), [])
                index = {name.strip(): i for i, name in enumerate(names)}
                positions = [index.get(n) for n in wanted]
                columns = [[] for _ in wanted]
                for record in csv.reader(io.StringIO(body.decode("utf-8"), newline="")):
                    if not record:
                        continue
                    width = len(record)
                    for col, pos in zip(columns, positions):
                        value = record[pos] if pos is not None and pos < width else None
                        col.append(value if value != "" else None)
                    if len(columns[0]) >= rows_per_batch:
                        yield emit(p, columns)
                        columns = [[] for _ in wanted]
                if columns[0]:
                    yield emit(p, columns)

    chunks = _archives(spark, path).mapInArrow(
        cut, "archive_path string, chunk bigint, header string, body binary"
    )
    text = chunks.repartition("archive_path", "chunk").mapInArrow(parse, text_schema)
    typed = [
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else strict_cast(F.col(f.name), f.name, f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return text.select(*(["archive_path"] if with_archive else []), *typed)


def load_static_tables(
    spark: SparkSession,
    path: str,
    root: str,
    members: dict[str, tuple[str, T.StructType]] = STATIC_MEMBERS,
) -> dict[str, DataFrame]:
    """Load the named members of one schedule archive and store each under its table name.

    Each table is written to ``root/<name>`` replacing any earlier version and
    returned as read back from there.
    """
    out = {}
    for name, (member, schema) in members.items():
        target = os.path.join(root, name)
        replace_table(archive_csv_scan(spark, path, member, schema), target)
        out[name] = spark.read.schema(schema).parquet(target)
    return out
