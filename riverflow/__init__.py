"""River-discharge analytics on Spark.

Turns gridded hourly runoff into flow along a river network, keeps validated hourly, daily and
monthly discharge archives up to date incrementally, compares each basin's monthly flow with its
long-term quantiles and renders the resulting status classes as tiled grid tables.
"""

__version__ = "0.1.0"
