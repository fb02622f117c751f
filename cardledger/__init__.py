"""Card-ledger analytics on Spark: balances, reports, authorization, audit history and integrity."""
