"""Writers, catalog publication and the layered warehouse.

A layer table is a Parquet directory registered in the catalog as
``<layer>.<table>``. Every full write goes to a fresh versioned directory and
the catalog entry is switched to it only after the write has committed, so

* a stopped or failed write never replaces a complete table,
* readers of the old version keep a consistent table until the switch,
* a job never reads and overwrites the same directory in one step.

Earlier versions stay on storage; removing them is left to the storage
retention policy, since this library deletes nothing it did not make in the
same run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYER_COMMENTS = {
    "staging": "Raw files converted to Parquet, one dataset per entity",
    "bronze": "Tables as received, repeated rows allowed",
    "silver": "Cleaned and enriched tables",
    "gold": "Business-level tables and summaries",
}


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system names it: absolute, with its scheme, and without escapes."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any file the DataFrame reads lies at or under ``path``."""
    spark = df.sparkSession
    target = _qualified(spark, path)
    jvm = spark.sparkContext._jvm
    # Spark reports its input files as escaped URIs; one file of each folder is enough.
    folders = {f.rpartition("/")[0]: f for f in df.inputFiles()}
    for f in folders.values():
        src = _qualified(spark, jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString())
        if src == target or src.startswith(target + "/"):
            return True
    return False


# Locations this process has written. An overwrite only ever replaces one of
# these; data found anywhere else is never deleted.
_WRITTEN_HERE: set[str] = set()

# A session has one current database; questions asked from several threads take turns.
_CURRENT_DATABASE = Lock()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    check_source: bool = True,
) -> None:
    """Replace the data and schema at ``path``.

    Refuses, before anything is deleted, when ``df`` reads from ``path`` itself,
    and when ``path`` holds data this process did not write: such data is kept,
    and a new version belongs in a new location (see :class:`Warehouse`). The
    source check lists the input files on the driver; callers writing to a
    location that cannot be an input (a fresh versioned directory) skip it.
    Jobs that run again and again should use :meth:`Warehouse.write`, because a
    later process may not replace what this one wrote.
    """
    if fmt not in ("parquet", "orc", "json", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    key = _qualified(df.sparkSession, path)
    if key not in _WRITTEN_HERE and _exists(df.sparkSession, path):
        raise ValueError(f"refusing to overwrite {path!r}: it holds data this job did not write")
    if check_source and reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path!r}: the data being written is read from it")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _WRITTEN_HERE.add(key)
    writer.save(path)


def write_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add the rows of ``df`` to ``path`` without deduplication; nothing is removed."""
    if fmt not in ("parquet", "orc", "json", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    df.write.format(fmt).mode("append").save(path)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def is_bucketed(spark: SparkSession, name: str) -> bool:
    """Whether the catalog expects the files of table ``name`` to be hash-bucketed."""
    return not spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").isEmpty()


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def publish_table(
    spark: SparkSession,
    name: str,
    location: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Register the data at ``location`` under ``name``, replacing any earlier table of that name.

    The data is not copied. When the schema is unchanged the catalog entry is
    re-pointed in one step; otherwise the old entry is dropped and recreated. So is
    the entry of a bucketed table: the files at ``location`` are plain ones, which
    can't be read by the old entry's buckets.
    Dropping an external table leaves its files in place; a managed table is
    refused, because dropping it would delete data. A partitioned table, whose
    ``schema`` must be given, is always recreated and its partitions are registered from
    the directory layout, so no partition of an earlier version stays attached.
    """
    loc = _quote(location)
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if (existing.tableType or "").upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        new_schema = schema if schema is not None else spark.read.format(fmt).load(location).schema
        if not partition_by and not is_bucketed(spark, name) and _same_columns(spark.table(name).schema, new_schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{loc}'")
            spark.sql(f"REFRESH TABLE {name}")
            return
        spark.sql(f"DROP TABLE {name}")
    if partition_by:
        # Declared columns, because an empty table has no file to infer them from.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{loc}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{loc}'")


class Warehouse:
    """Layer namespaces and versioned table locations under one root directory.

    Warehouses without a ``prefix`` share the namespaces ``staging``, ``bronze``, ``silver`` and ``gold``, so the last
    writer of a table name wins. A ``prefix`` gives a job namespaces of its own, such as ``<prefix>_silver``.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.prefix = prefix
        self._versions: dict[str, list[str]] = {}

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}" if self.prefix else layer

    def create_layers(self, layers: Sequence[str] = ("staging", "bronze", "silver", "gold")) -> None:
        """Create the layer namespaces if missing; running it again changes nothing."""
        for layer in layers:
            comment = _quote(LAYER_COMMENTS.get(layer, layer))
            # The namespace's own folder sits under this root, not under the working directory.
            location = _quote(f"{self.root}/{layer}.db")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} COMMENT '{comment}' LOCATION '{location}'")

    def new_location(self, layer: str, name: str) -> str:
        path = f"{self.root}/{layer}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self._versions.setdefault(f"{self.namespace(layer)}.{name}", []).append(path)
        return path

    def remove_old_versions(self, layer: str, name: str) -> None:
        """Delete the files of earlier versions of ``layer.name`` that this object wrote; the current one and all others stay.

        For data that must not remain anywhere. DataFrames that read an earlier version fail from then on.
        """
        written = self._versions.get(f"{self.namespace(layer)}.{name}", [])
        for path in written[:-1]:
            hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        del written[:-1]

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new version of ``layer.name`` and return the stored table."""
        return self.write_counted(layer, name, df, partition_by, bucket_by, buckets)[0]

    def write_counted(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ) -> tuple[DataFrame, int]:
        """As :meth:`write`, also returning the number of rows stored.

        The count is observed while the rows are written, so the table is not
        scanned a second time. With ``bucket_by`` the table is hash-bucketed on
        those columns into ``buckets`` files, so later joins and aggregations on
        the same key with the same bucket count need no shuffle.
        """
        path = self.new_location(layer, name)
        seen = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        # Counted after the shuffle, so that rows of a repeated map stage don't count twice.
        placed = df.repartition(buckets or 200, *bucket_by) if bucket_by else df
        observed = placed.observe(seen, F.count(F.lit(1)).alias("n"))
        full = f"{self.namespace(layer)}.{name}"
        if bucket_by:
            self._write_bucketed(full, observed, path, list(bucket_by), buckets or 200)
        else:
            # The version directory is new, so it cannot be among the inputs being read.
            write_overwrite(observed, path, self.fmt, partition_by, check_source=False)
            publish_table(self.spark, full, path, self.fmt, df.schema, partition_by)
        return self.table(layer, name), int(seen.get["n"])

    def _write_bucketed(self, full: str, df: DataFrame, path: str, keys: list[str], buckets: int) -> None:
        """Write a bucketed version under a temporary name, then swap it in for ``full``.

        The rows come hash-partitioned on the keys into ``buckets`` partitions, so
        each task writes exactly one bucket file.
        """
        temporary = f"{full}__v{uuid.uuid4().hex[:12]}"
        (
            df.write.format(self.fmt)
            .bucketBy(buckets, *keys)
            .sortBy(*keys)
            .option("path", path)
            .saveAsTable(temporary)
        )
        if self.spark.catalog.tableExists(full):
            existing = self.spark.catalog.getTable(full)
            if (existing.tableType or "").upper() == "MANAGED":
                raise ValueError(f"{full} is a managed table; refusing to replace it")
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.sql(f"ALTER TABLE {temporary} RENAME TO {full}")

    def replace_partitions(self, layer: str, name: str, df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
        """Make the rows of ``df`` the whole content of those partitions of ``layer.name`` whose ``column`` is in ``values``.

        The rows go to a fresh directory, and each partition of the catalog entry is then pointed at its part of it;
        a partition without rows is dropped. Files of all other partitions stay as they are. Readers may see some partitions
        before and some after the change, but none half-written.
        """
        full, path = f"{self.namespace(layer)}.{name}", self.new_location(layer, name)
        if values:
            write_overwrite(df.hint("rebalance", column), path, self.fmt, [column], check_source=False)
            old = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {full}").collect()}
            written = self._partitions_at(path, column)
            for value in sorted({*values, *written}):
                part = f"PARTITION ({column} = '{_quote(value)}')"
                location = f"'{_quote(written[value])}'" if value in written else None
                if value in old:
                    self.spark.sql(f"ALTER TABLE {full} {part} SET LOCATION {location}" if location else f"ALTER TABLE {full} DROP {part}")
                elif location:
                    self.spark.sql(f"ALTER TABLE {full} ADD {part} LOCATION {location}")
            self.spark.sql(f"REFRESH TABLE {full}")
        return self.table(layer, name)

    def _partitions_at(self, path: str, column: str) -> dict[str, str]:
        """Directory of each partition value written under ``path``."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
        return {p.getName().split("=", 1)[1]: p.toString() for p in names if p.getName().startswith(f"{column}=")}

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Append rows to ``layer.name``, creating it on first use."""
        full = f"{self.namespace(layer)}.{name}"
        location = table_location(self.spark, full)
        if location is None:
            location = self.new_location(layer, name)
            write_append(df, location, self.fmt)
            publish_table(self.spark, full, location, self.fmt)
        else:
            write_append(df, location, self.fmt)
            self.spark.sql(f"REFRESH TABLE {full}")
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace(layer)}.{name}")

    def sql(self, layer: str, question: str) -> DataFrame:
        """The answer to SQL text whose table names are those of ``layer``."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE:  # names are resolved before the call returns
            before = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.namespace(layer))
            try:
                return self.spark.sql(question)
            finally:
                catalog.setCurrentDatabase(before)

    def exists(self, layer: str, name: str) -> bool:
        """True when ``layer.name`` exists and was written under this warehouse's root."""
        location = table_location(self.spark, f"{self.namespace(layer)}.{name}")
        return location is not None and self.root.split(":")[-1].lstrip("/") in location
