"""emporium: marketplace analytics on Apache Spark.

Loads raw marketplace files (orders, customers, items, payments, reviews,
products, sellers, category translation, geolocation) into Spark tables,
builds a star schema of staging views, intermediate views and mart tables,
checks keys and relationships, profiles tables, and runs reports, streaming
jobs and models over the result. Everything is expressed with the Spark
DataFrame API so that Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"
