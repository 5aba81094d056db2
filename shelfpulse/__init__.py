"""Retail demand analytics and dynamic pricing on Spark.

The packages are layered in this order:

* ``functions`` and ``sizing``: column expressions and size-based execution strategies.
* ``sources``: readers and writers for directories, tables, topics and databases.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: batch and streaming jobs that connect sources to sinks.
* ``plans``: predefined queries over a directory containing the shop's tables.
"""

__version__ = "0.1.0"
