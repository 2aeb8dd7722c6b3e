"""Grocery price and inflation analytics on Spark.

The package turns crawled supermarket sitemaps and product pages into a
catalogue with comparable prices per kilogram or litre, loads monthly
inflation series incrementally, costs a configurable shopping basket per
store, and deflates basket totals to earlier years.

Every operator is a DataFrame transformation made of native Spark
expressions, keyed by store or series so one job serves many shops and
many indices at once.
"""

__version__ = "0.1.0"
