"""shoptrail: clickstream analytics for a web shop, written as Spark DataFrame jobs.

The library turns a shop's raw clickstream (cookie ownership, visit events and three small
dimensions: pages, event codes and campaigns) into user-behaviour metrics, product and category
funnels, visit-level campaign tables, campaign insights, data-quality reports, approximate
sketches, streaming summaries and simple behaviour models.

Every analysis is a lazy DataFrame transformation over a :class:`~shoptrail.sources.Clickstream`.
Each module under :mod:`shoptrail.plans` also exposes a ``*_job`` function of ``(spark, path)``
that loads the five tables from a folder of Parquet files and runs the analysis.
"""

from shoptrail.sources.tables import Clickstream, load_clickstream

__all__ = ["Clickstream", "load_clickstream"]
