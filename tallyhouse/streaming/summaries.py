"""Keeping summaries current as fact files arrive, with Structured Streaming.

A file stream delivers newly arrived files in micro-batches. Each micro-batch
is aggregated like a daily run's delta and added into the summary with the
same additive merge the batch jobs use, then published atomically in the
summary store under the micro-batch id. That id makes the publish
idempotent: after a crash Spark replays the unfinished micro-batch with the
same id, the store sees it was already applied and skips it, and the stream's
checkpoint (file offsets) makes a restart resume with exactly the files not
yet processed. Together: every row counted once, across stops and restarts,
whatever the batch sizes.

Late rows need no watermark: the summary is the state, keyed by business
keys, so a row dated long ago simply adds to its own key when it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.catalog import SummaryStore, TableSpec

BatchFn = Callable[[DataFrame], DataFrame]


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Files arriving under ``path`` (a folder or a glob) as a stream of rows."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def batch_key(stream_id: str, batch_id: int) -> str:
    """Names a micro-batch of one stream; batches of other streams into the same table have other names."""
    return f"{stream_id}-microbatch-{batch_id:012d}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark gives a stream at its first start and keeps in its checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def maintain_summary(stream: DataFrame, store: SummaryStore, spec: TableSpec, delta: BatchFn, checkpoint: str,
                     quarantine: BatchFn | None = None, quarantine_spec: TableSpec | None = None,
                     after_batch: Callable[[SummaryStore, str], None] | None = None,
                     merge: Callable[[SummaryStore, TableSpec, DataFrame, str], object] | None = None,
                     query_name: str | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Process every file available now into ``spec`` (additive merge per micro-batch), then stop.

    With ``processing_time`` (e.g. ``"5 minutes"``) the query keeps running,
    starting a micro-batch at that interval, and is returned while running.

    ``delta`` turns a micro-batch of rows into per-key measures; sums merge
    skipping nulls, so the result does not depend on batch sizes. With
    ``quarantine``, rows it selects are appended to ``quarantine_spec`` (once
    per micro-batch) and ``delta`` should leave them out. ``merge`` replaces
    the additive merge for summaries that keep other measures (e.g. a first
    position). ``after_batch`` runs after each publish (e.g. to rewrite a
    report), with the key of the micro-batch. Returns the finished query.
    """
    if not store.exists(spec.name):
        store.create(spec, if_exists="ignore")
    store.load(*[t.name for t in (spec, quarantine_spec) if t is not None])

    def process(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(stream_id(batch.sparkSession, checkpoint), batch_id)
        batch = batch.persist()
        try:
            tasks = []
            if quarantine is not None and quarantine_spec is not None:
                if not store.is_applied(quarantine_spec.name, key):
                    tasks.append(lambda: store.append(quarantine_spec, quarantine(batch), batch_id=key,
                                                      check_key=False))
            if merge is None:
                tasks.append(lambda: store.add(spec, delta(batch), batch_id=key, strict=False))
            elif not store.is_applied(spec.name, key):
                tasks.append(lambda: merge(store, spec, delta(batch), key))
            # The quarantine and the summary are different tables: publish them side by side.
            with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
                for done in [pool.submit(t) for t in tasks]:
                    done.result()
            if after_batch is not None:
                after_batch(store, key)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def merge_counts_and_first(store: SummaryStore, spec: TableSpec, delta: DataFrame, batch_key_: str) -> None:
    """Merge (key, count, first position) rows: counts add, the earliest position wins."""
    key = list(spec.key)
    current = store.read_or_empty(spec)
    merged = current.unionByName(delta.select(*spec.columns)).groupBy(*key).agg(
        F.sum("count").alias("count"), F.min("first_seen").alias("first_seen"))
    store.publish(spec.name, merged, spec, batch_id=batch_key_)
