"""cargolens: order-line analytics on Spark.

Turns a raw order-line feed into a star schema (customers, products, routes
and one fact row per line), audits it, and reports on delivery delay, route
risk, revenue trends, customer lifetime value, category margins and the
effect of discounts on profit.  Every operator is a DataFrame transformation
built from Spark's own functions, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
