"""Postal-prefix centroids and buyer-to-seller distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import fold_accents, fold_accents_sql
from shoplake.operators.reports import distinct_lines, distinct_orders

EARTH_RADIUS_KM = 6371.0
# Bounding box of valid points (latitude, longitude); points outside are data errors.
LAT_RANGE = (-35.0, 5.3)
LNG_RANGE = (-75.0, -33.0)


def _mode(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent ``value`` per ``key`` over rows, ties to the smallest text."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(alias))


def zip_centroids(points: DataFrame) -> DataFrame:
    """One location per postal prefix: mean of its distinct in-country points, most common city and state."""
    kept = points.where(
        F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE)
    ).withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
    coords = (
        kept.select("zip_code_prefix", "geolocation_lat", "geolocation_lng")
        .distinct()
        .groupBy("zip_code_prefix")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )
    city = _mode(kept, "zip_code_prefix", "geolocation_city", "city")
    state = _mode(kept, "zip_code_prefix", "geolocation_state", "state")
    return coords.join(city, "zip_code_prefix").join(state, "zip_code_prefix").select(
        "zip_code_prefix", "points", "lat", "lng", "city", "state"
    )


GEOLOCATION_ZIP_CENTROIDS_SQL = """
WITH k AS (SELECT * FROM geo_points WHERE geolocation_lat BETWEEN -35 AND 5.3 AND geolocation_lng BETWEEN -75 AND -33),
c AS (SELECT geolocation_zip_code_prefix AS z, count(*) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM k) GROUP BY 1),
ci AS (SELECT z, arg_min(v, (-n, v)) AS city FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS v, count(*) AS n
       FROM k GROUP BY 1, 2) GROUP BY z),
st AS (SELECT z, arg_min(v, (-n, v)) AS state FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS v, count(*) AS n
       FROM k GROUP BY 1, 2) GROUP BY z)
SELECT c.z AS zip_code_prefix, points, lat, lng, city, state FROM c JOIN ci USING (z) JOIN st USING (z)
"""


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def customer_seller_distance(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, points: DataFrame
) -> DataFrame:
    """Buyer and seller postal prefixes and their centroid distance for every distinct order line.

    Centroids are attached to the customer and seller tables first (one row per
    customer or seller), so each line meets exactly one row per side; the seller
    join is the only one on a skewed key, and adaptive execution splits it.
    """
    cent = zip_centroids(points).select("zip_code_prefix", "lat", "lng")
    cust = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")).join(
        cent.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
        "customer_zip",
        "left",
    )
    sell = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).join(
        cent.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "seller_zip",
        "left",
    )
    order_cust = distinct_orders(orders, "customer_id").join(cust, "customer_id", "left")
    rows = (
        distinct_lines(lines, "seller_id")
        .join(order_cust, "order_id", "left")
        .join(sell, "seller_id", "left")
    )
    return rows.select(
        "order_id",
        "order_item_id",
        "customer_zip",
        "seller_zip",
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"),
    )


CUSTOMER_SELLER_DISTANCE_SQL = f"""
WITH cent AS ({GEOLOCATION_ZIP_CENTROIDS_SQL}),
l AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, seller_id FROM order_lines),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
x AS (SELECT l.order_id, l.order_item_id, c.customer_zip_code_prefix AS customer_zip, s.seller_zip_code_prefix AS seller_zip
      FROM l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
      LEFT JOIN shop_sellers s ON l.seller_id = s.seller_id)
SELECT x.order_id, x.order_item_id, x.customer_zip, x.seller_zip,
       2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2))) AS distance_km
FROM x LEFT JOIN cent a ON x.customer_zip = a.zip_code_prefix LEFT JOIN cent b ON x.seller_zip = b.zip_code_prefix
"""

_SPACES = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+"


def clean_city(text: Column) -> Column:
    """A city in lower-case ASCII, single-spaced, without what follows a ``/``; NULL if no letter is left."""
    before_slash = F.substring_index(F.lower(fold_accents(text)), "/", 1)
    city = F.trim(F.regexp_replace(before_slash, _SPACES, " "))
    return F.when(F.regexp_like(city, F.lit(r"\p{L}")), city)


def repaired_seller_cities(sellers: DataFrame, points: DataFrame) -> DataFrame:
    """One clean city per seller: its own, else the usual one of its postal prefix, else NULL; ``city_source`` says which."""
    kept = points.where(F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE))
    postal = _mode(kept, "geolocation_zip_code_prefix", "geolocation_city", "city").select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"), clean_city(F.col("city")).alias("postal")
    )
    rows = sellers.select("seller_id", "seller_zip_code_prefix", F.col("seller_city").alias("raw_city"), clean_city(F.col("seller_city")).alias("own"))
    source = F.when(F.col("own").isNotNull(), "seller").when(F.col("postal").isNotNull(), "postal").otherwise("none")
    return rows.join(postal, "seller_zip_code_prefix", "left").select(
        "seller_id", "raw_city", F.coalesce("own", "postal").alias("city"), source.alias("city_source")
    )


def _clean_city_sql(text: str) -> str:
    city = f"trim(regexp_replace(split_part(lower({fold_accents_sql(text)}), '/', 1), '{_SPACES}', ' ', 'g'))"
    return f"CASE WHEN regexp_matches({city}, '\\p{{L}}') THEN {city} END"


REPAIRED_SELLER_CITIES_SQL = f"""
WITH z AS ({GEOLOCATION_ZIP_CENTROIDS_SQL}),
c AS (SELECT seller_id, seller_city AS raw_city, {_clean_city_sql('seller_city')} AS own, {_clean_city_sql('z.city')} AS postal
      FROM shop_sellers LEFT JOIN z ON zip_code_prefix = seller_zip_code_prefix)
SELECT seller_id, raw_city, coalesce(own, postal) AS city,
       CASE WHEN own IS NOT NULL THEN 'seller' WHEN postal IS NOT NULL THEN 'postal' ELSE 'none' END AS city_source FROM c
"""
