"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.session import DEFAULT_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
# State stores of a stream on a small cluster; a larger one has one per core.
MIN_STORES = 16


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """The session with the `wanted` settings; its own are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rocksdb_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started within keep their state in RocksDB, whatever the session is set to.

    That store holds large state on disk, out of the executors' heap.  A query takes the setting when it starts.
    """
    return _settings(spark, {STATE_STORE: DEFAULT_CONF[STATE_STORE]})


def live_state(spark: SparkSession) -> AbstractContextManager[None]:
    """As `rocksdb_state`, for queries with small batches: with no more state stores than the cluster can use at once.

    Every batch opens and commits each store, so with Spark's 200 partitions small batches cost nothing else.  A
    query keeps the number it first started with.
    """
    stores = min(int(spark.conf.get(PARTITIONS)), max(MIN_STORES, spark.sparkContext.defaultParallelism))
    return _settings(spark, {STATE_STORE: DEFAULT_CONF[STATE_STORE], PARTITIONS: str(stores)})


def start(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start `stream` into a foreachBatch `sink(df, batch_id)` with a checkpoint."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update") -> None:
    """Process all input available now, then stop (an incremental run)."""
    query = start(stream, checkpoint, sink, output_mode, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
