"""Tables that streaming micro-batches merge into.

``BucketedTable`` rewrites the hash buckets that a batch touches.
``VersionedTable`` is for results that every batch replaces: micro-batch ``n`` reads version ``n - 1``, merges its new rows and writes
version ``n`` with overwrite mode. Structured Streaming replays a batch with
the same id and the same input after a failure, so a replay rewrites the
same version from the same inputs and leaves the table as it was: no row is
lost or counted twice. After each version is written a one-row pointer table
records it as current; readers follow the pointer.

Batch ids of one streaming checkpoint are consecutive, so version ``n - 1``
always exists once batch ``n`` runs. A table therefore belongs to one
checkpoint; both live in the same job folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.sources.storage import cut_lineage

MergeFn = Callable[[DataFrame | None, DataFrame], DataFrame]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def version_path(self, version: int) -> str:
        """Versions take two folders in turn, so that the table never holds more than the last two."""
        return f"{self.path}/v={version % 2}"

    @property
    def pointer_path(self) -> str:
        return f"{self.path}/_current"

    def _read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self.pointer_path).first()
        except AnalysisException:
            return None
        return None if row is None else int(row["version"])

    def read(self) -> DataFrame:
        """The current table; empty with the table's schema before the first batch."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self._read_version(version)

    def merge_batch(self, batch: DataFrame, batch_id: int, merge: MergeFn) -> None:
        """Write version ``batch_id`` as ``merge(version batch_id - 1, batch)`` and make it current."""
        previous = self._read_version(batch_id - 1) if batch_id > 0 else None
        merged = merge(previous, batch)
        merged.write.mode("overwrite").parquet(self.version_path(batch_id))
        self.spark.createDataFrame([(batch_id,)], "version bigint").coalesce(1).write.mode("overwrite").parquet(self.pointer_path)


class BucketedTable:
    """A table kept in hash buckets of a key, into which micro-batches are merged.

    A batch reads and rewrites only the buckets its keys fall into. Each bucket
    has two slots. A merge writes the slots that are not in use, and then one
    small manifest file that names the slot in use of every bucket. Until that
    file is in place readers see the table as it was, so a merge that stops
    anywhere loses nothing and is simply done again. Manifests take two folders
    in turn, and the one with the higher version counts.

    The merge must keep a row of every key, and give the same result when a batch
    is merged again, as maxima do; then a replayed batch leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.strip().split(" ")[0] for f in schema.split(",")]
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def manifest(self) -> tuple[int, dict[int, int]]:
        """The manifest's version and the slot in use of every bucket that has rows."""
        found = (0, {})
        for turn in range(2):
            try:
                rows = self.spark.read.schema("version bigint, bucket int, slot int").parquet(f"{self.path}/manifest/{turn}").collect()
            except AnalysisException:
                continue
            if rows and rows[0]["version"] > found[0]:
                found = rows[0]["version"], {r["bucket"]: r["slot"] for r in rows}
        return found

    def _rows(self, slots: dict[int, int]) -> DataFrame:
        """Stored rows of the given buckets, each from its slot."""
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, bucket int, slot int").parquet(f"{self.path}/data")
        used = [F.col("bucket").isin([b for b, s in slots.items() if s == slot]) & (F.col("slot") == slot) for slot in range(2)]
        return stored.where(used[0] | used[1]).select(*self.columns)

    def read(self) -> DataFrame:
        """The current table; empty with the table's schema before the first batch."""
        return self._rows(self.manifest()[1])

    def merge_batch(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace each bucket that the batch touches by ``merge`` of its stored and new rows."""
        new = cut_lineage(batch.select(*self.columns), "merged_batch")
        touched = [r[0] for r in new.select(self.bucket).distinct().collect()]
        if not touched:
            return
        version, slots = self.manifest()
        free = {bucket: 1 - slots.get(bucket, 1) for bucket in touched}
        merged = merge(self._rows({b: s for b, s in slots.items() if b in free}).unionByName(new)).withColumn("bucket", self.bucket)
        second = F.col("bucket").isin([b for b, s in free.items() if s == 1])
        placed = merged.withColumn("slot", F.when(second, 1).otherwise(0))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(f"{self.path}/data")
        self._commit(version + 1, slots | free)

    def _commit(self, version: int, slots: dict[int, int]) -> None:
        """Put the manifest in place: one file, which Spark's commit moves there whole."""
        rows = [(version, bucket, slot) for bucket, slot in slots.items()]
        manifest = self.spark.createDataFrame(rows, "version bigint, bucket int, slot int").coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.path}/manifest/{version % 2}")
