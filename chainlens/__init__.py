"""chainlens: distributed analytics over landed Ethereum-style chain data on Spark.

Raw blocks, receipts and event logs land as Parquet in their JSON-RPC wire form
(hex quantities as strings).  chainlens decodes them with built-in Spark column
expressions, joins them into a typed ledger and runs reports, screens, graph
analyses and streaming jobs over it as ordinary DataFrame plans.
"""

__version__ = "0.1.0"
