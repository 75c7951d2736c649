"""Run a streaming job on an inbox folder, or replay a stored table through it in batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortpay.sources import files
from cohortpay.sources.batches import write_batches
from cohortpay.sources.scratch import materialize, scratch_scope
from cohortpay.sources.store import Store
from cohortpay.sources.tables import (
    SCHEMAS,
    file_fingerprint,
    collect_file_fingerprints,
    read_table,
    create_small_df,
    table_path,
)

# A large backlog is processed in micro-batches of about this size.
MAX_BYTES_PER_BATCH = 64 * 1024**3
MAX_FILES_PER_BATCH = 512
# By default Spark ignores files that are more than a week older than the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming ``query`` that passes each output micro-batch and its batch id to ``handle``."""

    store: Store
    name: str
    handle: Callable[[DataFrame, int | None], object]
    query: Callable[[DataFrame], DataFrame] = lambda stream_df: stream_df
    output_mode: str = "append"

    def drain(self, stream_df: DataFrame) -> None:
        """Resume from the job's checkpoint, process all available data, and stop."""
        checkpoint_dir = f"{self._home.path}/checkpoint"
        writer = (
            self.query(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
        if not files.list_names(self.store.spark, f"{checkpoint_dir}/commits"):
            # No data has arrived yet. Process an empty batch to create the output tables with their schemas.
            self._handle(
                self.query(
                    create_small_df(self.store.spark, [], stream_df.schema.toDDL())
                ),
                None,
            )

    def feed(self, table: str, data_dir: str, inbox: str | None) -> None:
        """Process the Parquet files in ``inbox`` in place or, without an inbox, the new rows of ``table``."""
        if inbox is not None:
            self.drain(
                self._stream(table, inbox, maxBytesPerTrigger=MAX_BYTES_PER_BATCH)
            )
            return
        delivered_paths = [
            self._deliver(batch_path) for batch_path in self._stage(table, data_dir)
        ]
        files_per_batch = max(
            [
                1,
                *(
                    len(files.list_names(self.store.spark, batch_path))
                    for batch_path in delivered_paths
                ),
            ]
        )
        self.drain(
            self._stream(
                table,
                self._inbox,
                maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
            )
        )

    def feed_in_groups(self, table: str, data_dir: str) -> None:
        """Process a table's new rows, keeping rows with the same first-column value in one micro-batch."""
        pending_paths = self._stage(table, data_dir)
        stream_df = self._stream(table, self._inbox)
        for batch_path in pending_paths:
            self._deliver(batch_path)
            self.drain(stream_df)
        if not pending_paths:
            self.drain(stream_df)

    @property
    def _home(self) -> Store:
        return self.store.child(f"streams/{self.name}")

    @property
    def _inbox(self) -> str:
        return f"{self._home.path}/inbox"

    def _stage(self, table: str, data_dir: str) -> list[str]:
        """Stage the table's new rows as batches and return the paths of all pending batches.

        The ``sources`` document tracks file fingerprints and pending staging folders. If files were only
        added, just those are read. If any was rewritten, the table is diffed against all previously staged rows.
        """
        spark = self.store.spark
        sources_doc = self._home.document("sources")
        files.make_folder(spark, self._inbox)
        known_fingerprints, staging_dirs = (
            sources_doc.read() if sources_doc.exists() else ([], [])
        )
        current_fingerprints = collect_file_fingerprints(
            spark, table_path(data_dir, table)
        )
        if new_fingerprints := current_fingerprints - set(known_fingerprints):
            columns = StructType.fromDDL(SCHEMAS[table]).names
            df = read_table(spark, data_dir, table)
            new_staging_dir = f"staged/{uuid.uuid4().hex}"
            with scratch_scope():
                if current_fingerprints.issuperset(known_fingerprints):
                    df = df.filter(file_fingerprint().isin(*new_fingerprints)).select(
                        *columns
                    )
                else:
                    previous = spark.read.schema(SCHEMAS[table]).options(
                        **RECURSIVE_LOOKUP_OPTIONS
                    )
                    previous = previous.parquet(
                        self._inbox, *self._waiting(staging_dirs)
                    )
                    df = (
                        df.filter(file_fingerprint().isin(*current_fingerprints))
                        .select(*columns)
                        .exceptAll(previous)
                    )
                    df = materialize(df, "gained")
                write_batches(df, columns[0], self._home.child(new_staging_dir).path)
            staging_dirs = [
                *(
                    staging_dir
                    for staging_dir in staging_dirs
                    if self._waiting([staging_dir])
                ),
                new_staging_dir,
            ]
            sources_doc.write([sorted(current_fingerprints), staging_dirs])
        return self._waiting(staging_dirs)

    def _waiting(self, staging_dirs: list[str]) -> list[str]:
        folders = (self._home.child(staging_dir).path for staging_dir in staging_dirs)
        return [
            f"{folder}/{batch_name}"
            for folder in folders
            for batch_name in files.list_names(self.store.spark, folder)
        ]

    def _deliver(self, batch_path: str) -> str:
        """Move a staged batch into the job's own inbox, so it is always either pending or delivered."""
        delivered_path = f"{self._inbox}/{uuid.uuid4().hex}"
        files.move(self.store.spark, batch_path, delivered_path)
        return delivered_path

    def _handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        with scratch_scope():
            self.handle(batch_df, batch_id)

    def _stream(self, table: str, folder: str, **options: object) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[table])
        reader = self.store.spark.readStream.schema(schema).options(
            **NO_FILE_AGE_LIMIT_OPTIONS, **RECURSIVE_LOOKUP_OPTIONS, **options
        )
        return reader.parquet(str(folder)).select(*schema.names)
