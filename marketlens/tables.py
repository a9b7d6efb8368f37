"""Lazy access to raw and cleaned tables of one raw folder.

``CleanTables(spark, raw_dir)`` reads each raw source with its declared
schema on first use and exposes the cleaned DataFrame; nothing runs until
an action. Plans receive these DataFrames, so the same plan code serves
raw folders and warehouse tables alike.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import cleaning
from marketlens.schemas import WAREHOUSE_KEYS
from marketlens.sources.layers import layers, read_layers
from marketlens.sources.raw import read_raw
from marketlens.sources.warehouse import table_path


class CleanTables:
    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def shoppers(self) -> DataFrame:
        return cleaning.clean_shoppers(self.raw("shoppers"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw("sellers"))

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("order_reviews"))


RAW_PRODUCTS = "raw_products"
"""Products with their gaps, stored beside ``dim_products``: the medians that fill the gaps change with every batch."""


def read_warehouse(spark: SparkSession, warehouse_dir: str, name: str, until: int | None = None) -> DataFrame:
    """A stored table as of now, or as of its layer ``until``, with all batches merged since its load."""
    gaps = table_path(warehouse_dir, RAW_PRODUCTS)
    if name == "dim_products" and any(part.number for part in layers(spark, gaps, until)):
        return cleaning.clean_products(read_layers(spark, gaps, WAREHOUSE_KEYS[name], until))
    return read_layers(spark, table_path(warehouse_dir, name), WAREHOUSE_KEYS.get(name), until)


class WarehouseTables(CleanTables):
    """The same interface over stored warehouse tables (already clean)."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        super().__init__(spark, warehouse_dir)

    def _t(self, name: str) -> DataFrame:
        return read_warehouse(self.spark, self.raw_dir, name)

    @cached_property
    def orders(self):
        return self._t("dim_orders")

    @cached_property
    def shoppers(self):
        return self._t("dim_customers")

    @cached_property
    def products(self):
        return self._t("dim_products")

    @cached_property
    def sellers(self):
        return self._t("dim_sellers")

    @cached_property
    def lines(self):
        return self._t("fact_order_items")

    @cached_property
    def payments(self):
        return self._t("fact_payments")

    @cached_property
    def reviews(self):
        return self._t("fact_reviews")
