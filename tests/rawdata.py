"""Build small raw extracts for tests: rows given as dicts, other columns null."""

from __future__ import annotations

import datetime as dt

from marketlens.schemas import RAW_SCHEMAS


def write_raw(spark, folder, tables: dict[str, list[dict]]) -> str:
    """Write every raw source (empty when not given) as ``<folder>/<name>.parquet``."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def order(oid, cust="c1", status="delivered", purchase="2018-01-01 10:00:00", approved=None,
          delivered=None, estimate="2018-01-20 00:00:00", line=1, ingested=None):
    return {
        "order_id": oid, "customer_id": cust, "order_status": status,
        "order_purchase_timestamp": purchase, "order_approved_at": approved,
        "order_delivered_carrier_date": None, "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimate, "line_no": line,
        "ingested_at": ingested or dt.datetime(2018, 1, 1, 12),
    }


def payment(oid, seq, value, kind="credit_card", inst=1):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": inst, "payment_value": value}


def review(rid, oid, score, line=1):
    return {"review_id": rid, "order_id": oid, "review_score": score, "review_creation_date": "2018-01-21 00:00:00",
            "line_no": line, "ingested_at": dt.datetime(2018, 1, 22)}


def line(oid, item, product="p1", seller="s1", price=10.0, freight=1.0):
    return {"order_id": oid, "order_item_id": item, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2018-01-03 00:00:00", "price": price, "freight_value": freight}
