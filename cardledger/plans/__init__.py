"""Ready-made jobs over a folder of stored tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
card-ledger tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
