"""Hand-worked cases that pin NULL, tie and fan-out behaviour independently of any reference SQL.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shoplake.functions import calendar as cal
from shoplake.functions import measures, text
from shoplake.operators import orders as om
from shoplake.operators import reports
from shoplake.sources.schemas import SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def shop(spark):
    orders = [
        ("o1", "c1", "delivered", "2018-03-03 10:00:00", "2018-03-03 10:10:30", "2018-03-05 10:00:00", "2018-03-10 16:00:00", "2018-03-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-03-05 00:00:00", "2018-03-05 00:08:42", "2018-03-06 23:51:18", "2018-03-07 00:00:00", "2018-03-07 00:00:00"),
        ("o3", "c3", "shipped", "2018-04-01 12:00:00", None, None, None, "2018-04-20 00:00:00"),
        ("o4", "c9", "created", "2018-04-03 09:00:00", None, None, None, None),
    ]
    orders = [r[:3] + tuple(ts(x) for x in r[3:]) for r in orders]
    customers = [("c1", "u1", 1000, "sao paulo", "SP"), ("c2", "u1", 1000, "sao paulo", "SP"), ("c3", "u2", 2000, "rio", "RJ")]
    payments = [
        ("o1", 1, "credit_card", 1, 80.0),
        ("o1", 2, "voucher", 1, 10.0),
        ("o1", 3, "voucher", 1, 10.0),
        ("o2", 1, "cash", 1, 50.0),
        ("o3", 1, "credit_card", 2, 30.0),
    ]
    reviews = [
        ("r1", "o1", 5, None, "bom", ts("2018-03-12 00:00:00"), ts("2018-03-13 10:00:00")),
        ("r2", "o3", 2, None, None, ts("2018-04-05 00:00:00"), ts("2018-04-06 10:00:00")),
        ("r3", "o3", 3, "ok", "chegou", ts("2018-04-07 00:00:00"), ts("2018-04-08 10:00:00")),
    ]
    sellers = [("s1", 1, "campinas", "SP"), ("s2", 2, "04482255", "SP"), ("s3", 3, None, "SP")]
    lines = [
        ("o1", 1, "p1", "s1", ts("2018-03-04 00:00:00"), 40.0, 5.0),
        ("o1", 2, "p1", "s1", ts("2018-03-04 00:00:00"), 40.0, 15.0),
        ("o2", 1, "p2", "s2", ts("2018-03-06 00:00:00"), 45.0, 5.0),
        ("o3", 1, "p3", "s3", ts("2018-04-02 00:00:00"), 25.0, 5.0),
    ]
    mk = spark.createDataFrame
    return {
        "orders": mk(orders, SCHEMAS["shop_orders"]),
        "customers": mk(customers, SCHEMAS["shop_customers"]),
        "payments": mk(payments, SCHEMAS["order_payments"]),
        "reviews": mk(reviews, SCHEMAS["order_reviews"]),
        "sellers": mk(sellers, SCHEMAS["shop_sellers"]),
        "lines": mk(lines, SCHEMAS["order_lines"]),
    }


def test_enriched_orders(shop):
    rows = {r.order_id: r for r in om.silver_orders(shop["orders"]).collect()}
    o1, o2, o3, o4 = rows["o1"], rows["o2"], rows["o3"], rows["o4"]
    assert (o1.minutes_to_approve, o1.days_to_deliver, o1.hours_to_deliver) == (10.5, 5.25, 126.0)
    assert (o1.total_elapsed_days, o1.total_elapsed_hours, o1.overdue) == (7.25, 174.0, True)
    assert (o1.delay_hours, o1.delay_days, o1.number_day_of_week, o1.day_of_week, o1.weekend) == (16.0, 0.67, 7, "Sábado", True)
    assert (o2.minutes_to_approve, o2.days_to_deliver, o2.hours_to_deliver) == (8.7, 0.01, 0.15)
    assert (o2.total_elapsed_days, o2.overdue, o2.delay_days, o2.number_day_of_week, o2.weekend) == (2.0, False, 0.0, 2, False)
    assert (o3.minutes_to_approve, o3.overdue, o3.delay_hours, o3.day_of_week, o3.weekend) == (None, False, 0.0, "Domingo", True)
    assert (o4.days_to_deliver, o4.overdue, o4.number_day_of_week, o4.day_of_week) == (None, False, 3, "Terça-feira")
    assert o1.month_year == "03-2018" and o1.order_purchase_year == 2018 and o1.order_purchase_month == 3


def test_payment_summary_set_semantics(shop):
    r = om.payment_summary(shop["payments"]).where("order_id = 'o1'").first()
    assert (r.total_payment_sequential, r.total_payment_value, r.payment_types) == (3, 100.0, ["credit_card", "voucher"])


def test_wide_table_fanout(shop):
    gold = om.gold_orders(shop["orders"], shop["payments"], shop["reviews"])
    ids = sorted(r.order_id for r in gold.collect())
    assert ids == ["o1", "o2", "o3", "o3", "o4"]
    o4 = gold.where("order_id = 'o4'").first()
    assert o4.total_payment_value is None and o4.payment_types is None and o4.review_id is None
    months = [tuple(r) for r in om.orders_by_month(gold).collect()]
    assert months == [(2018, 3, 2), (2018, 4, 3)]


def test_orders_per_customer_keeps_null_group(shop):
    co = om.gold_customer_orders(shop["orders"], shop["payments"], shop["reviews"], shop["customers"])
    got = {tuple(r) for r in om.orders_per_customer(co).collect()}
    assert got == {("u1", 2, True), ("u2", 2, True), (None, 1, False)}


def test_seller_city_revenue_drops_junk_and_null_cities(shop):
    got = [tuple(r) for r in om.revenue_by_seller_city(shop["lines"], shop["sellers"]).collect()]
    assert got == [("campinas", 2, 80.0, 20.0, 100.0)]


def test_column_name_cleaning():
    assert [text.clean_column_name(n) for n in ["Tax 5%", "Preço (R$)", "e-mail", "a - b", "Invoice ID"]] == [
        "tax_5",
        "preco_r",
        "email",
        "a__b",
        "invoice_id",
    ]
    with pytest.raises(ValueError):
        text.normalized_names(["A b", "a_b"])
    with pytest.raises(ValueError):
        text.normalized_names(["%%"])


def test_weekday_of_null_read_from_parquet(spark, tmp_path):
    path = str(tmp_path / "nulls")
    spark.createDataFrame([(None,)], "d date").write.parquet(path)
    r = spark.read.parquet(path).select(cal.weekday_name(F.col("d")).alias("n"), cal.weekend_flag(F.col("d")).alias("w")).first()
    assert (r.n, r.w) == (None, False)


def test_combine_date_time_and_unit_tax(spark):
    df = spark.createDataFrame([("1/5/2019", "13:08", 10.5, 7), ("2/30/2019", "25:00", 10.5, 0)], "d string, t string, tax double, q int")
    rows = df.select(
        cal.combine_date_time(cal.parse_us_date(F.col("d")), F.col("t")).alias("ts"),
        F.try_divide(F.col("tax"), F.col("q")).alias("u"),
    ).collect()
    assert rows[0].ts == dt.datetime(2019, 1, 5, 13, 8) and rows[0].u == 1.5
    assert rows[1].ts is None and rows[1].u is None


def test_quartile_labels_and_tied_cuts(spark):
    df = spark.createDataFrame([(10.0,), (11.0,), (30.0,), (31.0,), (None,)], "x double")
    got = [r.q for r in df.select(measures.quartile_label(F.col("x"), F.lit(10), F.lit(20), F.lit(30)).alias("q")).collect()]
    assert got == ["Q1", "Q2", "Q3", "Q4", "Q4"]
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    got = [r.q for r in df.select(measures.quartile_label(F.col("x"), F.lit(1), F.lit(1), F.lit(1)).alias("q")).collect()]
    assert got == ["Q1", "Q4"]


def test_tier_rules_over_all_triples(spark):
    qs = ["Q1", "Q2", "Q3", "Q4"]
    triples = list(itertools.product(qs, qs, qs))
    df = spark.createDataFrame(triples, "r string, f string, v string")
    tiers = [r.t for r in df.select(measures.tier(F.col("r"), F.col("f"), F.col("v")).alias("t")).collect()]
    assert (tiers.count("Gold"), tiers.count("Silver"), tiers.count("Bronze")) == (2, 2, 60)


def test_text_cleaning(spark):
    # Made-up review text with accents, punctuation, a line feed, CR and an emoji.
    df = spark.createDataFrame([("São Paulo",), ("Straße",), ("olá,\nmundo_1!",), ("Æther œuvre\r\n😀 ok",), (None,)], "s string")
    got = [r.c for r in df.select(text.clean_text(F.col("s")).alias("c")).collect()]
    assert got == ["Sao Paulo", "Strasse", "olamundo_1", "AEther oeuvre\r ok", None]
    twice = [r.c for r in df.select(text.clean_text(text.clean_text(F.col("s"))).alias("c")).collect()]
    assert twice == got
    folded = [r.c for r in df.select(text.fold_accents(F.col("s")).alias("c")).collect()]
    assert folded[:2] == ["Sao Paulo", "Strasse"]


@pytest.mark.parametrize(
    "seconds,unit,expected",
    [(522, "hours", 0.15), (522, "days", 0.01), (-522, "hours", -0.15), (30, "minutes", 0.5), (1799, "hours", 0.5), (0, "days", 0.0)],
)
def test_elapsed_time_rounds_half_away_from_zero(spark, seconds, unit, expected):
    start = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(seconds=seconds), start)], "a timestamp, b timestamp")
    assert df.select(cal.elapsed_time(F.col("a"), F.col("b"), unit).alias("x")).first().x == expected


def test_elapsed_time_cuts_fractions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0, 0, 1, 100000), dt.datetime(2020, 1, 1, 0, 0, 0, 900000))], "a timestamp, b timestamp"
    )
    assert df.select(cal.elapsed_time(F.col("a"), F.col("b"), "minutes").alias("x")).first().x == 0.02
    with pytest.raises(ValueError):
        cal.elapsed_time(F.col("a"), F.col("b"), "weeks")


def test_every_latin_letter_folds_to_ascii(spark):
    letters = [chr(c) for c in [0xAA, 0xBA, *range(0xC0, 0x180)] if chr(c).isalpha()]
    df = spark.createDataFrame([(c,) for c in [*letters, "ĳs", "ǆ"]], "s string")
    folded = [r.c for r in df.select(text.fold_accents(F.col("s")).alias("c")).collect()]
    assert all(c.isascii() and c for c in folded)
    assert folded[-2:] == ["ijs", "dz"]
    assert text.clean_column_name("Nº Pedido") == "no_pedido"


@pytest.mark.parametrize("constant", ["x", "y"])
def test_no_line_through_points_without_spread(spark, constant):
    """28 orders in 4 partitions, all handed over, or all delivered, after the same time."""
    start = dt.datetime(2018, 5, 1)
    rows = []
    for i in range(28):
        sent = start + dt.timedelta(minutes=43 if constant == "x" else 43 + i)
        arrived = start + dt.timedelta(days=9 if constant == "y" else 5 + i)
        rows.append((f"o{i}", "c", "delivered", start, start, sent, arrived, start + dt.timedelta(days=30)))
    orders = spark.createDataFrame(rows, SCHEMAS["shop_orders"]).repartition(4)
    row = reports.dispatch_vs_delivery(orders).first()
    assert row.n == 28 and row.correlation is None
    assert (row.slope is None) == (row.intercept is None) == (constant == "x")
