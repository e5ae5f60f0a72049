"""shopflow: retail order and inventory analytics on Apache Spark.

Purchases, supplier shipments and owner reorders arrive as `$`-separated
message topics.  shopflow decodes them, replays them through a per-item
inventory ledger (price check, backorders, releases, automatic reorders and
marked-up prices) and reports on sales, peak prices, reorder sizes, revenue,
expenses and top-earning items, all-time and per 2-minute event-time window,
in batch or with Structured Streaming.

Layout:

* ``functions``  column expressions: wire-text codecs, money, dense ranking.
* ``sources``    topic tables, the item table (parquet or JDBC), quotes, sinks.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      whole jobs over a folder of tables, one per named query.
* ``streaming``  the same jobs as checkpointed streaming queries.
"""

import sys

from pyspark import cloudpickle

from shopflow.session import build_session, storage_root

# Functions that run inside tasks (the ledger fold) are shipped with their
# code, so executors need no installed copy of shopflow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "storage_root"]
