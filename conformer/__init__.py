"""Conformer: turns raw insurance claim and contract feeds into a typed, keyed,
partitioned transactions table on Apache Spark.

The package is organised the way the data flows:

* ``conformer.functions`` - column expressions (code mappings, date parsing,
  MD4 keys, CSV text decoding, UTC time helpers);
* ``conformer.operators`` - DataFrame-to-DataFrame steps (contract joins,
  schema conformance, audits, reconciliation, version reduction, lookups);
* ``conformer.sources`` - readers and writers (feed line decoding, CSV files,
  the partitioned transactions table, CSV export);
* ``conformer.plans`` - whole loads (claims to transactions, daily batch
  history, upserts, retries of held-back claims);
* ``conformer.streaming`` - Structured Streaming versions of the loads.
"""

__all__ = ["schemas"]
