"""Versioned storage for job outputs, with atomic commits.

Spark's overwrite mode deletes a table before rewriting it, and a retried append duplicates rows.
Here each write goes to a new folder and is then committed by a versioned JSON manifest that lists
the table's folders. A failed job therefore leaves the previous version readable, and nothing is ever
deleted. Concurrency is optimistic: if two writers conflict, the later commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortpay.operators.joins import anti_join_keys
from cohortpay.sources import files
from cohortpay.sources.scratch import create_scratch_folder

COMMIT = "_commit"
UPSERTS_BEFORE_COMPACTION = 16
APPENDS_BEFORE_COMPACTION = 32

# Comma-separated CSV with a header that round-trips strings unchanged. A null is written as an empty
# field and an empty string as "". Reading with a nullValue that never occurs keeps the two distinct.
CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}, "csv": CSV}
READ_OPTIONS = {"parquet": {}, "json": {}, "csv": CSV | {"nullValue": "\uffff"}}


@dataclass(frozen=True)
class Document:
    """A small versioned JSON value, such as scaling statistics. Reads return the latest version."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self._has(1)

    def read(self) -> Any:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return json.loads(files.read_text(self.spark, self._file(version)))

    def write(self, value: Any, version: int | None = None) -> None:
        """Write the next version. With an explicit ``version``, fail if another writer has already written it."""
        file_path = self._file(version or self.version() + 1)
        files.create_text_file(
            self.spark, file_path, json.dumps(value, ensure_ascii=False)
        )

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so binary search avoids a long listing."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def _has(self, version: int) -> bool:
        return files.exists(self.spark, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:08d}.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. In a table with ``keys``, later folders supersede earlier ones by key.

    ``notes`` holds metadata needed to interpret the rows, such as their scaler, and is committed with them.
    """

    version: int
    schema: dict
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    last_batch: int = -1
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table backed by a manifest.

    A stream passes its ``batch_id`` with each write. Batches that are already committed are
    skipped, which makes the write idempotent across restarts.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self._manifests.exists()

    def folders(self) -> list[str]:
        """Return the data folders of the current version. The table's other data folders are obsolete."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._rows(self._current())

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata committed with the current version."""
        return self._current().notes

    def file_format(self) -> str:
        return self._current().file_format

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self._commit(df, Manifest(0, df.schema.jsonValue()))

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        empty_manifest = Manifest(
            self._manifests.version(), df.schema.jsonValue(), file_format, partition_by
        )
        return self._rows(self._commit(df, replace(empty_manifest, notes=notes)))

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        order_by: Sequence[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage.

        The latest folders are periodically compacted, sorted by ``order_by``, so that reads list few folders.
        """
        manifest = self._add(df, (), batch_id, **notes)
        if len(manifest.folders) > APPENDS_BEFORE_COMPACTION:
            self._merge_latest(manifest, order_by)
        return self._scan(manifest, manifest.folders[-1:])

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``df`` by ``keys`` with null-safe matching. Only the delta is written (merge-on-read)."""
        if len(self._add(df, keys, batch_id).folders) > UPSERTS_BEFORE_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current snapshot into one folder, after many small appends or upserts."""
        manifest = self._current()
        if len(manifest.folders) > 1:
            self._commit(self._rows(manifest), replace(manifest, folders=()))

    @property
    def _manifests(self) -> Document:
        return Document(self.spark, f"{self.path}/_manifest")

    def _current(self) -> Manifest:
        return Manifest(**self._manifests.read())

    def _merge_latest(self, manifest: Manifest, order_by: Sequence[str]) -> None:
        """Compact the latest folders, skipping leading ones larger than all later ones combined to limit rewrites."""
        sizes = [
            files.get_folder_size(self.spark, f"{self.path}/{folder}")
            for folder in manifest.folders
        ]
        merge_start = 0
        while merge_start < len(sizes) - 2 and sizes[merge_start] > sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        df = self._scan(manifest, manifest.folders[merge_start:])
        self._commit(
            df.orderBy(*order_by) if order_by else df,
            replace(manifest, folders=manifest.folders[:merge_start]),
        )

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        schema = schema.add(COMMIT, "integer") if manifest.keys else schema
        reader = self.spark.read.format(manifest.file_format).options(
            **READ_OPTIONS[manifest.file_format]
        )
        if manifest.file_format == "csv":
            # multiLine makes files unsplittable, so enable it only if a string column could contain line breaks.
            string_cols = {
                column.name
                for column in schema
                if isinstance(column.dataType, StringType)
            }
            reader = reader.option(
                "multiLine", bool(string_cols - set(manifest.partition_by))
            )
        df = reader.schema(schema).load([f"{self.path}/{folder}" for folder in folders])
        return df.select(*schema.names) if manifest.partition_by else df

    def _rows(self, manifest: Manifest) -> DataFrame:
        base_folder, *delta_folders = manifest.folders
        if not (manifest.keys and delta_folders):
            return self._scan(manifest, manifest.folders).drop(COMMIT)
        # The base folder holds most of the table, so it is only anti-joined against the keys in the deltas.
        base_df = self._scan(manifest, [base_folder])
        delta_df = self._scan(manifest, delta_folders)
        join_key = F.struct(*manifest.keys).alias("_key")
        unchanged_df = anti_join_keys(
            base_df.select("*", join_key),
            delta_df.select(join_key),
            spread_by=base_df.columns,
        )
        if len(delta_folders) > 1:
            latest_commit = F.max(COMMIT).over(Window.partitionBy(*manifest.keys))
            delta_df = delta_df.withColumn(
                "_current", F.col(COMMIT) == latest_commit
            ).filter("_current")
        return (
            unchanged_df.select(*base_df.columns)
            .unionByName(delta_df.select(*base_df.columns))
            .drop(COMMIT)
        )

    def _add(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None, **notes: Any
    ) -> Manifest:
        manifest = (
            self._current()
            if self.exists()
            else Manifest(0, df.schema.jsonValue(), keys=keys)
        )
        manifest = replace(manifest, notes={**manifest.notes, **notes})
        schema = StructType.fromJson(manifest.schema)
        if manifest.partition_by:
            raise ValueError(f"{self.path} is partitioned and can only be replaced")
        if list(manifest.keys) != list(keys):
            raise ValueError(
                f"{self.path} is keyed by {list(manifest.keys)}, not by {list(keys)}"
            )
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if batch_id is None:
            return self._commit(df.select(*schema.names), manifest)
        if batch_id > manifest.last_batch:
            return self._commit(
                df.select(*schema.names), replace(manifest, last_batch=batch_id)
            )
        # The batch is already committed, but a stateful stream saves its state only if the batch is computed.
        df.write.format("noop").mode("append").save()
        return manifest

    def _commit(self, df: DataFrame, before: Manifest) -> Manifest:
        folder = f"rows-{uuid.uuid4().hex}"
        after = replace(
            before, version=before.version + 1, folders=[*before.folders, folder]
        )
        output_df = df.withColumn(COMMIT, F.lit(after.version)) if after.keys else df
        writer = output_df.write.format(after.file_format).options(
            **WRITE_OPTIONS[after.file_format]
        )
        writer.save(
            f"{self.path}/{folder}", partitionBy=list(after.partition_by) or None
        )
        self._manifests.write(asdict(after), after.version)
        return after


@dataclass(frozen=True)
class Store:
    """A folder of named tables and documents."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Store:
        """Return the store in ``output_dir``, or a scratch store for callers that only need a job's result."""
        return cls(
            spark,
            files.qualify_path(
                spark, str(output_dir or create_scratch_folder(spark, "output"))
            ),
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def document(self, name: str) -> Document:
        return Document(self.spark, f"{self.path}/{name}")

    def child(self, name: str) -> Store:
        return Store(self.spark, f"{self.path}/{name}")

    def new_child(self, name: str) -> Store:
        """Return a child store at a new, unique path under ``name``."""
        return self.child(f"{name}/{uuid.uuid4().hex}")
