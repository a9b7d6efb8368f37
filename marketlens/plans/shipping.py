"""How far order lines travel, from the points known for each postal prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.functions import floor_days
from marketlens.plans.cleaning import with_clean_ctes

EARTH_RADIUS_KM = 6371.0


def postal_centres(geo_points: DataFrame) -> DataFrame:
    """Median latitude and longitude of the distinct points of each postal prefix."""
    points = geo_points.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
    )
    return points.dropna().distinct().groupBy("prefix").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points given in degrees, on a sphere."""
    across = F.pow(F.sin(F.radians(lat_a - lat_b) / 2), 2)
    along = F.pow(F.sin(F.radians(lng_a - lng_b) / 2), 2)
    chord = across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def shipping_distances(clean_orders: DataFrame, clean_shoppers: DataFrame, clean_sellers: DataFrame,
                       clean_lines: DataFrame, geo_points: DataFrame) -> DataFrame:
    """Every order line with its freight, the distance from seller to shopper and the delivery time.

    Places are joined to sellers and shoppers first, so each line is joined to
    its order and its seller only. What is missing gives a null distance.
    """
    centres = postal_centres(geo_points)
    sellers = clean_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("prefix")).join(centres, "prefix").select(
        "seller_id", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng")
    )
    shoppers = clean_shoppers.select("customer_id", F.col("customer_zip_code_prefix").alias("prefix")).join(centres, "prefix").select(
        "customer_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")
    )
    days = floor_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    orders = clean_orders.select("order_id", "customer_id", days.alias("delivery_time_days")).join(shoppers, "customer_id", "left")
    lines = clean_lines.select("order_id", "order_item_id", "freight_value", "seller_id")
    placed = lines.join(orders, "order_id", "left").join(sellers, "seller_id", "left")
    distance = great_circle_km(*(F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")))
    return placed.select("order_id", "order_item_id", "freight_value", distance.alias("distance_km"), "delivery_time_days")


SHIPPING_DISTANCES_SQL = with_clean_ctes("""
, points AS (SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geo_points
             WHERE NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)),
centres AS (SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM points GROUP BY prefix)
SELECT l.order_id, l.order_item_id, l.freight_value,
       12742.0::DOUBLE * asin(sqrt(least(1.0::DOUBLE, pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))) + 0 * (a.lat + b.lat) AS distance_km,
       CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_time_days
FROM clean_order_lines l LEFT JOIN clean_orders o ON l.order_id = o.order_id
LEFT JOIN clean_shoppers c ON o.customer_id = c.customer_id LEFT JOIN clean_sellers s ON l.seller_id = s.seller_id
LEFT JOIN centres a ON a.prefix = s.seller_zip_code_prefix LEFT JOIN centres b ON b.prefix = c.customer_zip_code_prefix
""", "clean_orders", "clean_shoppers", "clean_sellers", "clean_order_lines")
