"""Road-incident ingestion and analytics on Spark.

Poll responses for a catalog of rectangular zones are turned into topic messages
of flat incidents, decoded into typed incidents, exploded into one row per vertex
and appended to per-zone point tables; analytics run on top of those tables. All
operators are DataFrame transformations that work on batch and streaming frames.
"""

__version__ = "0.1.0"
