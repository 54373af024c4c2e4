"""Readers, writers, catalog publication and the versioned warehouse."""

from __future__ import annotations

import datetime as dt
import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shoplake.sources.files import csv_scan, csv_scan_multiline
from shoplake.sources.records import ends_quoted
from shoplake.sources.schemas import SCHEMAS
from shoplake.sources.sinks import Warehouse, publish_table, table_location, write_append, write_overwrite
from shoplake.workspace import run_dir, warehouse_dir


def _csv_field(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    s = str(v)
    if any(ch in s for ch in ',"\r\n') or s == "":
        return '"' + s.replace('"', '""') + '"'
    return s


def _write_csv(path, header, rows):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(_csv_field(v) for v in r) + "\n")


def test_multiline_csv_keeps_newlines_quotes_and_spaces(spark, tmp_path):
    # Made-up reviews holding CRLF, LF, doubled quotes, spaces, an emoji and an empty title.
    t = dt.datetime(2018, 1, 2, 3, 4, 5)
    rows = [
        ("r1", "o1", 5, None, "linha 1\r\nlinha 2", t, t),
        ("r2", "o2", 1, "", 'ele disse "não", e saiu', t, t),
        ("r3", "o3", 3, "  título  ", " espaço \n😀 ", t, None),
        ("r3", "o3", 3, "  título  ", " espaço \n😀 ", t, None),
    ]
    path = str(tmp_path / "reviews")
    _write_csv(path, SCHEMAS["order_reviews"].names, rows)
    got = sorted(tuple(r) for r in csv_scan_multiline(spark, path, SCHEMAS["order_reviews"]).collect())
    assert got == sorted(rows)


@pytest.mark.parametrize("block, ending", [("7", "\n"), ("100", "\n"), ("100", "\r\n"), ("2000", "\n")])
def test_multiline_csv_is_split_at_any_position(spark, tmp_path, block, ending):
    # Made-up titles and messages from pieces that look like the ends of fields and records.
    pieces = ['"', '""', ",", "\n", "\r\n", '",', ',"', " ", "é", "\r", "text"]
    pick = random.Random(5)
    texts = [None, *("".join(pick.choices(pieces, k=pick.randrange(12))) for _ in range(79))]
    rows = [(f"r{i}", texts[i], texts[-i], i) for i in range(80 if block != "7" else 15)]
    lines = ["id,title,message,score", *(",".join(_csv_field(v) for v in r) for r in rows)]
    (tmp_path / "t.csv").write_bytes("".join(line + ending for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        df = csv_scan(spark, str(tmp_path), StructType.fromDDL("id string, title string, message string, score int"), multiline=True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)  # has no effect on a file that was opened
    assert df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, df.collect())) == sorted(rows)


@pytest.mark.parametrize(
    "line, from_outside, from_inside",
    [
        (b"a,b", False, True),
        (b'a,"b', True, False),
        (b'a,"b ""c"", d",e', False, False),
        (b'a,"b ""c"",', True, False),
        (b'5" pipe,b', False, False),
        (b'end",b', False, False),
        (b'end",b,"', True, True),
        (b'""', False, True),
    ],
)
def test_open_quotes_at_the_end_of_a_line(line, from_outside, from_inside):
    assert (ends_quoted(line, False), ends_quoted(line, True)) == (from_outside, from_inside)


def test_csv_keeps_text_dates_and_leading_zeros(spark, tmp_path):
    # Made-up invoice rows.
    rows = [
        ("012-34-5678", "A", "Yangon", "Member", "Female", "Health and beauty", 74.69, 7, 26.1415, 548.9715,
         "1/5/2019", "13:08", "Ewallet", 522.83, 4.761904762, 26.1415, 9.1),
        ("012-34-5678", "A", "Yangon", "Member", "Female", "Health and beauty", 74.69, 7, 26.1415, 548.9715,
         "1/5/2019", "13:08", "Ewallet", 522.83, 4.761904762, 26.1415, None),
    ]
    path = str(tmp_path / "invoices")
    _write_csv(path, SCHEMAS["store_invoices"].names, rows)
    got = sorted((tuple(r) for r in csv_scan(spark, path, SCHEMAS["store_invoices"]).collect()), key=str)
    assert got == sorted(rows, key=str)


def test_overwrite_replaces_schema_and_refuses_own_source(spark, tmp_path):
    path = str(tmp_path / "t")
    write_overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    write_overwrite(spark.createDataFrame([("k", 2.5), ("k", 2.5)], "k string, v double"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["k", "v"] and back.count() == 2
    with pytest.raises(ValueError):
        write_overwrite(back.where("v > 0"), path)
    assert spark.read.parquet(path).count() == 2


@pytest.mark.parametrize("form", ["plain", "with space", "relative", "uri"])
def test_overwrite_refuses_its_source_however_the_path_is_written(spark, tmp_path, form):
    path = str(tmp_path / ("own source" if form == "with space" else "own"))
    # Relative to the folder that the JVM runs in.
    home = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    path = {"relative": os.path.relpath(path, home), "uri": f"file://{path}"}.get(form, path)
    write_overwrite(spark.range(4), path)
    with pytest.raises(ValueError, match="read from it"):
        write_overwrite(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 4


def test_overwrite_never_replaces_data_it_did_not_write(spark, tmp_path):
    path = str(tmp_path / "foreign")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        write_overwrite(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_append_twice_keeps_every_copy(spark, tmp_path):
    path = str(tmp_path / "a")
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    write_append(df, path)
    write_append(df, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 1, 1, 1, 2, 2]


def test_publish_replaces_table_and_schema(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch_io")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    write_overwrite(spark.createDataFrame([(1, "x")], "id int, name string"), a)
    write_overwrite(spark.createDataFrame([("q", 2.0, True)], "k string, v double, f boolean"), b)
    publish_table(spark, "scratch_io.t", a)
    publish_table(spark, "scratch_io.t", b)
    assert spark.table("scratch_io.t").columns == ["k", "v", "f"]
    assert [tuple(r) for r in spark.table("scratch_io.t").collect()] == [("q", 2.0, True)]
    assert os.path.exists(a)


def test_warehouse_versions_and_rerun(spark):
    wh = Warehouse(spark, run_dir(spark, "io-test"))
    wh.create_layers()
    wh.create_layers()
    first = wh.write("silver", "io_probe", spark.range(5))
    loc1 = table_location(spark, "silver.io_probe")
    second = wh.write("silver", "io_probe", wh.table("silver", "io_probe").where("id < 3"))
    loc2 = table_location(spark, "silver.io_probe")
    # A reader resolved before the rewrite keeps its consistent snapshot.
    assert loc1 != loc2 and second.count() == 3 and first.count() == 5
    assert wh.exists("silver", "io_probe")
    other = Warehouse(spark, run_dir(spark, "io-test-other"))
    assert not other.exists("silver", "io_probe")
    appended = wh.append("silver", "io_probe", spark.range(2))
    assert appended.count() == 5


def test_normalize_columns_renames_in_one_projection(spark):
    from shoplake.operators.sales import column_name_report, normalize_columns

    df = spark.createDataFrame([(1, 2.0)], "`Invoice ID` int, `Tax 5%` double")
    assert normalize_columns(df).columns == ["invoice_id", "tax_5"]
    report = [tuple(r) for r in column_name_report(df).collect()]
    assert report == [(1, "Invoice ID", "invoice_id"), (2, "Tax 5%", "tax_5")]


def test_partitioned_versions_read_back_and_prune(spark):
    wh = Warehouse(spark, run_dir(spark, "partition-test"))
    wh.create_layers(("gold",))
    df = spark.range(100).selectExpr("id", "id % 3 as p")
    stored, n = wh.write_counted("gold", "part_probe", df, partition_by=["p"])
    assert n == 100 and stored.count() == 100 and stored.where("p = 1").count() == 33
    plan = stored.where("p = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p" in plan
    wh.write("gold", "part_probe", df.where("id < 10"), partition_by=["p"])
    assert wh.table("gold", "part_probe").count() == 10


@pytest.mark.parametrize(
    "master, folder, root",
    [
        ("yarn", None, "hdfs:/shared"),
        ("spark://host:7077", None, "hdfs:/shared"),
        ("local-cluster[3,4,1024]", None, "hdfs:/shared"),
        ("yarn", "hdfs:/tables", "hdfs:/tables"),
        ("local[4]", None, "default"),
    ],
)
def test_tables_of_a_cluster_go_to_a_shared_folder(spark, master, folder, root):
    home = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    context = SimpleNamespace(master=master, _jvm=spark.sparkContext._jvm)
    default = f"file:{home}/spark-warehouse"
    session = SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": folder or default, "spark.checkpoint.dir": "hdfs:/shared"})
    assert warehouse_dir(session, "x").startswith(f"{default if root == 'default' else root}/shoplake/x-")


def test_tables_of_a_cluster_need_some_shared_folder(spark):
    home = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    context = SimpleNamespace(master="yarn", _jvm=spark.sparkContext._jvm, getConf=dict, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": f"file:{home}/spark-warehouse"})
    with pytest.raises(RuntimeError, match="shared folder"):
        warehouse_dir(session, "x")
