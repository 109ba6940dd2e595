"""Runnable jobs: each reads the feed tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults,
reads the stored feeds (``claim_records``, ``contract_records``,
``feed_lines``, ``lookup_replies``) from ``folder`` and runs the library's
operators over the whole tables.  Jobs that write tables put them in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``)
unless a path is given.
"""

# Run time stamped on transactions when a job is not given one, so reruns compare equal.
DEFAULT_AS_OF = "2023-04-15T00:14:37.157Z"
