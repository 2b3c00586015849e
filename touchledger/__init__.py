"""Multi-touch marketing attribution on Spark.

Builds a customer journey for each order from session, cost and order data, attributes the order to the
sessions that led to it, and reports cost and revenue per channel.
"""

__version__ = "0.2.0"
