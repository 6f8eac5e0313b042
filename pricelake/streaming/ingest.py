"""Continuous ingest of landed provider payloads.

Landed payloads are read as a file stream with a declared schema; each
micro-batch runs the refresh stages against the tables the previous batch
left (``foreachBatch``), with a checkpoint so a stopped stream resumes with
no payload lost or applied twice.  There is no watermark: late and corrected
items are upserted whatever their date, exactly as in the batch refresh.

Neither batch boundaries nor the order of files change the result: of all items
of a key landed so far the last by ``payload_id`` and ``position`` wins, and names
keep their stored or first values.  For this the store keeps the accepted items and
the earlier contents of the days they touch, and merges those days anew.  Log
and metric rows carry the batch id in their run id, so replaying a batch
after a failure does not append them twice.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.config import prepare
from pricelake.operators import bronze as B
from pricelake.plans import refresh as R
from pricelake.plans.store import LayerStore
from pricelake.sources.tables import table_path


def landing_pattern(source_dir: str, name: str = "payloads") -> str:
    """A file-stream path for a table stored as one file or as a folder of files.

    The stream source needs a folder or a pattern; a one-character class keeps
    the pattern matching exactly the table's own file or folder.
    """
    path = table_path(source_dir, name)
    head, _, tail = path.rpartition("/")
    return f"{head}/[{tail[0]}]{tail[1:]}"


def payload_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Payload rows of a landing folder (or file pattern) as a stream, oldest files first."""
    reader = prepare(spark).readStream.schema(schemas.PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _batch_params(params: R.RefreshParams, batch_id: int) -> R.RefreshParams:
    return dataclasses.replace(params, run_id=f"{params.run_id}-batch-{batch_id}")


def _touched_dates(spark: SparkSession, payloads: DataFrame) -> DataFrame:
    """Distinct dates of a batch's accepted items (bounded by the calendar)."""
    return B.accepted_items(payloads).select("applicable_on").distinct()


def run_stream(
    spark: SparkSession,
    store: LayerStore,
    landing: str,
    stages: str = "refresh",
    params: R.RefreshParams = R.RefreshParams(),
    files_per_batch: int | None = None,
) -> None:
    """Drain every landed payload through the stages and stop (``availableNow``).

    ``stages`` is ``'bronze'`` (land into bronze only) or ``'refresh'``
    (bronze, silver, gold and metrics).  Restarting with the same store
    resumes from its checkpoint.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        p = _batch_params(params, batch_id)
        batch = batch.persist()
        try:
            R.extract_to_bronze(store, batch, p, any_order=True)
            if stages == "refresh":
                # The first batch brings silver and gold in line with every stored
                # bronze item; later batches only revisit the dates they touched.
                dates = None
                if batch_id > 0:
                    _, dates = store.staging_table("touched_dates", _touched_dates(spark, batch))
                R.transform_to_silver(store, p, dates, any_order=True)
                R.aggregate_to_gold(store, p, dates)
                R.log_metrics(store, p)
        finally:
            batch.unpersist()

    query = (
        payload_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{stages}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed payloads of ``source_dir`` into its stored bronze table."""
    store = LayerStore.create(spark, "stream-bronze").import_layers(source_dir, ("bronze",))
    run_stream(spark, store, landing_pattern(source_dir), stages="bronze")
    return store.read("bronze")


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed payloads through bronze, silver and gold; returns the final silver table."""
    store = LayerStore.create(spark, "stream-refresh").import_layers(
        source_dir, ("bronze", "silver", "gold_state", "run_log")
    )
    run_stream(spark, store, landing_pattern(source_dir), stages="refresh")
    return store.read("silver")
