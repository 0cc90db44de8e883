"""Weather-station observation pipeline on Spark.

Raw text reports are cleaned into a typed, deduplicated bronze layer, keyed
and renamed into staging, repaired and imputed into the silver fact table,
and summarised into dimensions and per-station aggregates, with data-quality
checks between the layers. Every step is a ``DataFrame -> DataFrame``
function over Spark's public API.
"""

__version__ = "0.1.0"
