"""marketlens: batch and streaming analytics for marketplace order data on Spark.

The library turns raw marketplace extracts (orders, shoppers, products,
sellers, order lines, payments, reviews and postal points) into cleaned
warehouse tables, a per-order master table, business reports, customer
segments, lifetime-value tiers and churn, demand and delivery-delay models.
Every step is a DataFrame plan that Spark distributes; see README.md.
"""

__version__ = "0.1.0"
