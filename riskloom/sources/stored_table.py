"""A versioned Parquet table with atomic commits, for clusters without a table format.

Each change is written to a new data directory, then committed by writing a small versioned
manifest that lists the table's directories. A failure at any point leaves the previous version
readable, and no file is ever overwritten. Only one writer per table is supported at a time.

Tables used for key lookups set a ``bucket_key``. Large data directories are then hash-partitioned
on that key, so a batch reads only the buckets containing its keys, however scattered they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.joins import prefilter_by_keys
from riskloom.operators.reshape import union_with_tag, union_all
from riskloom.sources import files

# Maximum number of delta directories; exceeding it triggers compaction of the most recent ones.
MAX_PENDING_CHANGES = 8

# A directory's bucket count is the largest power of two that gives buckets of at least this size.
BUCKET_BYTES = 8 << 20
MAX_BUCKETS = 1 << 14

# A batch ID is a name, or an integer if batches arrive in increasing order, as in a stream.
BatchId = str | int


@dataclass
class _Manifest:
    """Metadata for one version. ``folders`` maps data directories, oldest first, to byte sizes."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    folders: dict[str, int] = field(default_factory=dict)
    batch_names: list[str] = field(default_factory=list)
    last_batch_number: int = -1
    bucket_key: str | None = None
    n_buckets: dict[str, int] = field(default_factory=dict)

    def bucket(self, n_buckets: int) -> Column:
        key_type = StructType.fromJson(self.schema)[self.bucket_key].dataType
        return pmod(xxhash64(col(self.bucket_key).cast(key_type)), n_buckets)

    def has_batch(self, batch_id: BatchId) -> bool:
        if isinstance(batch_id, int):
            return batch_id <= self.last_batch_number
        return batch_id in self.batch_names

    def add_batch(self, batch_id: BatchId) -> None:
        if isinstance(batch_id, int):
            self.last_batch_number = batch_id
        else:
            self.batch_names.append(batch_id)


class VersionedTable:
    """A table with atomic replace, append and upsert. Already committed batch IDs are skipped."""

    def __init__(self, spark: SparkSession, path: str, bucket_key: str | None = None):
        self.spark = spark
        self.path = str(path)
        self._bucket_key = bucket_key
        self._seen_version = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest().version > 0

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._latest().has_batch(batch_id)

    def batch_names(self) -> list[str]:
        """Return the IDs of committed named batches, oldest first."""
        return self._latest().batch_names

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the latest committed version, unaffected by later writes.

        If ``keys_df``, a DataFrame of one key column, is given, rows with other keys may be pruned.
        """
        manifest = self._latest()
        if not manifest.version:
            raise FileNotFoundError(f"No complete table in {self.path}")
        if keys_df is None:
            return self._rows(manifest, list(manifest.folders))
        bucket_ids = None
        if manifest.n_buckets and keys_df.columns == [manifest.bucket_key]:
            buckets_df = keys_df.select(manifest.bucket(MAX_BUCKETS)).distinct()
            bucket_ids = [bucket_id for (bucket_id,) in buckets_df.collect()]
        return prefilter_by_keys(
            [self._rows(manifest, list(manifest.folders), bucket_ids)], keys_df
        )[0]

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows`` and reset the committed batch IDs."""
        manifest = _Manifest(self._latest().version, rows.schema.jsonValue())
        self._write(manifest, rows)
        self._publish(manifest)

    def append(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Append rows to a table that has no key columns."""
        self._add(rows, [], batch_id)

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: BatchId) -> None:
        """Insert or update rows by key. Keys in ``rows`` must be unique and non-null.

        Only the changed rows are written, so the cost scales with batch size, not table size.
        """
        self._add(rows, list(keys), batch_id)

    def _add(self, rows: DataFrame, keys: list[str], batch_id: BatchId) -> None:
        manifest = self._latest()
        if manifest.has_batch(batch_id):
            return
        manifest.schema = manifest.schema or rows.schema.jsonValue()
        table_schema = StructType.fromJson(manifest.schema).simpleString()
        if rows.schema.simpleString() != table_schema:
            raise ValueError(
                f"{self.path} holds {table_schema}, not {rows.schema.simpleString()}"
            )
        if manifest.keys and keys != manifest.keys:
            raise ValueError(f"{self.path} is keyed by {', '.join(manifest.keys)}")
        manifest.keys = keys
        manifest.add_batch(batch_id)
        self._write(manifest, rows)
        if len(manifest.folders) > 1 + MAX_PENDING_CHANGES:
            self._merge_latest(manifest)
        self._publish(manifest)

    def _merge_latest(self, manifest: _Manifest) -> None:
        """Compact recent directories, skipping leading ones larger than all later ones combined."""
        names = list(manifest.folders)
        sizes = list(manifest.folders.values())
        n_skipped = 0
        while n_skipped < len(sizes) - 2 and sizes[n_skipped] > sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        self._write(manifest, self._rows(manifest, names[n_skipped:]))
        for name in names[n_skipped:]:
            del manifest.folders[name]
            manifest.n_buckets.pop(name, None)

    def _rows(
        self,
        manifest: _Manifest,
        folders: Sequence[str],
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        def scan_folder(name: str) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
            df = reader.parquet(f"{self.path}/data/{name}")
            if bucket_ids is not None and (n_buckets := manifest.n_buckets.get(name)):
                df = df.where(
                    col("bucket_").isin(
                        {bucket_id % n_buckets for bucket_id in bucket_ids}
                    )
                )
            return df.drop("bucket_")

        base_folder, *delta_folders = folders
        if not manifest.keys or not delta_folders:
            return union_all(map(scan_folder, folders))
        changes_df = union_with_tag(
            dict(enumerate(map(scan_folder, delta_folders))), "_upsert"
        )
        latest_first_window = Window.partitionBy(*manifest.keys).orderBy(
            desc("_upsert")
        )
        latest_df = changes_df.withColumn(
            "_age", row_number().over(latest_first_window)
        ).where("_age = 1")
        unchanged_df = scan_folder(base_folder).join(
            changes_df.select(*manifest.keys), manifest.keys, "left_anti"
        )
        return latest_df.drop("_upsert", "_age").unionByName(unchanged_df)

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are listed only once, as streams create very many."""
        if not self._seen_version:
            names = files.list_names(self.spark, f"{self.path}/versions")
            committed_versions = (
                name.removesuffix(".json") for name in names if name.endswith(".json")
            )
            self._seen_version = max(map(int, committed_versions), default=0)
        while files.exists(self.spark, self._manifest_path(self._seen_version + 1)):
            self._seen_version += 1
        if not self._seen_version:
            return _Manifest()
        return _Manifest(
            **files.read_json(self.spark, self._manifest_path(self._seen_version))
        )

    def _write(self, manifest: _Manifest, rows: DataFrame) -> None:
        """Write rows to a new data directory. If large, rewrite it bucketed by any bucket key."""
        manifest.bucket_key = manifest.bucket_key or self._bucket_key
        folder = files.ScratchFolder(self.spark, f"{self.path}/data")
        rows.write.parquet(folder.path)
        n_bytes = files.total_bytes(self.spark, folder.path)
        if manifest.bucket_key and n_bytes >= 2 * BUCKET_BYTES:
            staging_folder = folder
            folder = files.ScratchFolder(self.spark, f"{self.path}/data")
            n_buckets = min(
                1 << (n_bytes // BUCKET_BYTES).bit_length() - 1, MAX_BUCKETS
            )
            (
                self._rows(manifest, [staging_folder.name])
                .withColumn("bucket_", manifest.bucket(n_buckets))
                .repartition("bucket_")
                .sortWithinPartitions("bucket_", manifest.bucket_key)
                .write.partitionBy("bucket_")
                .parquet(folder.path)
            )
            staging_folder.remove()
            manifest.n_buckets[folder.name] = n_buckets
        manifest.folders[folder.name] = n_bytes

    def _publish(self, manifest: _Manifest) -> None:
        manifest.version += 1
        files.write_json(
            self.spark, self._manifest_path(manifest.version), asdict(manifest)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"
