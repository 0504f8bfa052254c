"""crashlens: road-crash analytics on Spark.

Lazy, parameterised DataFrame analyses over four crash-record tables
(persons, units, charges, property damages), built from reusable operators
for de-duplication, joins, distinct counts, ranking and top-k, plus a
manifest-driven CSV batch job and Structured Streaming variants.
"""

__version__ = "0.1.0"
