"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark reads such a file in one task, because a line break alone doesn't tell whether a record ends there. Here the file is
read as lines, block by block. A first pass finds which blocks start inside a quoted field. With that, each
task puts the records of its blocks together, and only records that cross a border between blocks are moved.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTED = rb'"[^"]*+(?:""[^"]*+)*+'

#: A line that ends inside a quoted field: whole fields, then a quote that isn't closed. Quotes within unquoted text are text.
OPEN_LINE = re.compile(rb'(?:(?:%b"[^,]*+|[^",][^,]*+)?+,)*+%b\Z' % (QUOTED, QUOTED))


def ends_quoted(line: bytes, starts_quoted: bool) -> bool:
    """Whether ``line`` ends inside a quoted field, given whether it starts inside one."""
    if b'"' not in line:
        return starts_quoted
    return OPEN_LINE.match(b'"' + line if starts_quoted else line) is not None


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """The lines of each block (file and position) that a task reads."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for block, group in groupby(rows, key=lambda row: row[:2]):
        yield block, (row[2] for row in group)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each block ends inside a quoted field, if it starts outside or inside one."""
    for (path, start), lines in _by_block(batches):
        outside, inside = False, True
        for line in lines:
            same = outside == inside
            outside = ends_quoted(line, outside)
            inside = outside if same else ends_quoted(line, inside)
        yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "outside": outside, "inside": inside}])


def _record_parts(ends: dict[str, list[tuple[int, bool]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from lines to records; records that cross a border of their block come in parts that name the block."""
    names = ["path", "start", "begins", "header", "record"]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for (path, start), lines in _by_block(batches):
            known = ends.get(path, [])
            before = bisect_left(known, (start,))
            quoted = before > 0 and known[before - 1][1]
            begins, header, record = not quoted, start == 0, []
            for line in lines:
                record.append(line)
                quoted = ends_quoted(line, quoted)
                if quoted:
                    continue
                text = b"\n".join(record).removesuffix(b"\r")
                if not begins:
                    rows.append((path, start, False, False, text))
                elif text and not header:
                    rows.append((None, None, True, False, text))
                    size += len(text)
                header = header and not text
                begins, record = True, []
                if size > 1 << 22 or len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if record:
                rows.append((path, start, begins, header, b"\n".join(record)))
        if rows:
            yield batch_of(rows)

    return parts


def _lines_in_fixed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path``, with its file and the position where its block starts.

    Spark cuts files by the number of cores that it has when a job starts. Both passes need the same blocks, so the
    files are opened in a session that cuts by size alone. The result belongs to ``spark`` again.
    """
    size = "spark.sql.files.maxPartitionBytes"
    opener = spark.newSession()
    opener.conf.set("spark.sql.files.minPartitionNum", "1")
    opener.conf.set(size, spark.conf.get(size))
    text = opener.read.option("lineSep", "\n").text(path)
    found = text.selectExpr("_metadata.file_path AS path", "_metadata.file_block_start AS start", "CAST(value AS binary) AS line")
    return spark.sql("SELECT '' AS path, 0L AS start, X'' AS line WHERE false").unionByName(found)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record (``record``) of the headed CSV files at ``path``, without headers and empty lines.

    Lines end with LF or CRLF. Line breaks inside quoted fields stay as they are.
    """
    lines = _lines_in_fixed_blocks(spark, path)
    # Lines without quotes change nothing, so the first pass leaves them out. It returns one row per block.
    with_quotes = lines.where(F.contains("line", F.lit(b'"')))
    blocks = with_quotes.mapInArrow(_block_ends, "path string, start long, outside boolean, inside boolean").collect()
    ends = defaultdict(list)
    for block in sorted(blocks):
        before = ends[block.path][-1][1] if ends[block.path] else False
        ends[block.path].append((block.start, block.inside if before else block.outside))

    parts = lines.mapInArrow(_record_parts(dict(ends)), "path string, start long, begins boolean, header boolean, record binary")
    whole = parts.where("path IS NULL").select(F.col("record").cast("string"))
    if not any(quoted for file in ends.values() for _, quoted in file):
        return whole
    # At most two parts per block: the end of an earlier record, then the beginning of a later one.
    in_order = Window.partitionBy("path").orderBy("start", "begins")
    crossing = (
        parts.where("path IS NOT NULL")
        .withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order))
        .groupBy("path", "number")
        .agg(
            F.max("header").alias("header"),
            F.sort_array(F.collect_list(F.struct("start", "begins", F.col("record").cast("string").alias("text")))).alias("parts"),
        )
        .where("NOT header")
        .select(F.array_join("parts.text", "\n").alias("record"))
    )
    return whole.unionByName(crossing)
