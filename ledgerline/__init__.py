"""Sales, finance and supply-chain reporting on Spark over a monthly star schema.

Modules:

- ``sources``: declared schemas, table scans and sinks.
- ``functions``: fiscal calendar, exact money arithmetic, SQL functions.
- ``operators``: current versions of the feeds and the reports built on them.
- ``plans``: runnable jobs, loads and table maintenance.
- ``streaming``: Structured Streaming jobs over the sales feed.
"""

from ledgerline.sources.tables import StarTables

__all__ = ["StarTables"]
