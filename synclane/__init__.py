"""synclane: keep keyed tables and message logs in sync with Spark.

Publish table rows as JSON records, decode and validate those records in batch or as a stream,
fill missing values from a column contract, and merge the latest record of each key into a target
table; with resumable reads, a consumption history, log health reports, and counting, paging and
ordered export alongside.
"""

__version__ = "0.1.0"
