"""Appends and upserts on plain Parquet: batches are written unchanged and merged on read."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattide.operators.joins import union_by_name
from chattide.operators.merge import STORED_VERSION, latest_version
from chattide.sinks.folders import BatchFolder
from chattide.sizes import estimated_bytes, is_small

# Batches are compacted into the first tier, that tier into the next, and so on.
_COMPACTION_TIERS = 3


class Table:
    """A merge-on-read table made up of `seed`, which is read in place, and subsequent batches.

    Without `keys`, batches are appended. With `keys`, `merge` reduces each key's versions to one
    row. Either way, write cost depends only on batch size. Every `tidy_every` batches are compacted
    into one, and files superseded by the previous compaction are removed. This bounds the folder
    count for long-running streams and gives readers that many batches to finish a scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_version,
        seed: DataFrame | None = None,
        tidy_every: int = 100,
    ):
        self.path = path
        self.keys = keys
        self._merge = merge
        self._seed = seed
        self._tidy_every = tidy_every
        self._batches = BatchFolder(spark, path, schema)
        self._compacted = BatchFolder(spark, f"{path}.compacted", self._batches.schema)
        tier_schema = StructType([*self._batches.schema]).add("written_by", "long")
        self._tiers = [
            BatchFolder(spark, f"{path}.bundles{n}", tier_schema)
            for n in range(_COMPACTION_TIERS)
        ]

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the stream that assigns this table's batch ids."""
        return f"{self.path}.checkpoint"

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch under the stream's `batch_id`, or under the next id if omitted."""
        active_batches = self._live(batch_id)
        if len(active_batches[self._batches]) >= self._tidy_every:
            self._tidy(active_batches)
        if batch_id is None:
            batch_id = (
                max(
                    (ids[-1] for ids in active_batches.values() if ids),
                    default=STORED_VERSION,
                )
                + 1
            )
        self._batches.commit(rows, batch_id)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the table's current state, or its state just prior to batch `before`.

        `where` filters row versions before the merge to allow file skipping. If it matches a
        version, it must also match all later versions of the same key.
        """
        base_df, delta_dfs = self._parts(before)
        if where is not None:
            base_df, delta_dfs = base_df.filter(where), [
                df.filter(where) for df in delta_dfs
            ]
        if not delta_dfs:
            return base_df
        return self._apply(base_df, union_by_name(*delta_dfs)).select(
            *self._batches.schema.names
        )

    def _live(self, before: int | None) -> dict[BatchFolder, list[int]]:
        """Return each folder's batch ids not superseded by compaction, from the snapshot down."""
        active_batches = {self._compacted: self._compacted.batch_ids(before)[-1:]}
        max_covered_id = max(active_batches[self._compacted], default=STORED_VERSION)
        for folder in (*reversed(self._tiers), self._batches):
            active_batches[folder] = folder.batch_ids(before, max_covered_id)
            max_covered_id = max(active_batches[folder], default=max_covered_id)
        return active_batches

    def _parts(self, before: int | None) -> tuple[DataFrame, list[DataFrame]]:
        """Return the latest snapshot and later deltas: compacted tiers, then individual batches."""
        active_batches = self._live(before)
        snapshot_ids = active_batches.pop(self._compacted)
        use_seed = not snapshot_ids and self._seed is not None
        base_df = (
            self._seed
            if use_seed
            else self._compacted.read(snapshot_ids).drop("batch_id")
        )
        after_snapshot = F.col("batch_id") > max(snapshot_ids, default=STORED_VERSION)
        return base_df, [
            self._versions(*entry).filter(after_snapshot)
            for entry in active_batches.items()
            if entry[1]
        ]

    def _versions(self, folder: BatchFolder, batch_ids: list[int]) -> DataFrame:
        df = folder.read(batch_ids)
        if folder is self._batches:
            return df
        return df.drop("batch_id").withColumnRenamed("written_by", "batch_id")

    def _apply(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        if not self.keys:
            return base_df.unionByName(delta_df.drop("batch_id"))

        def merge_deltas(df: DataFrame) -> DataFrame:
            versions_df = df.withColumn("batch_id", F.lit(STORED_VERSION)).unionByName(
                delta_df
            )
            return self._merge(versions_df, self.keys)

        changed_keys = delta_df.select(F.struct(*self.keys).alias("_key"))
        if is_small(base_df) or not is_small(changed_keys):
            return merge_deltas(base_df)
        # Small delta on a large table: broadcast its keys so unchanged rows avoid the shuffle.
        changed_keys = F.broadcast(changed_keys)
        join_condition = F.struct(*self.keys) == F.col("_key")
        unchanged_df = base_df.join(changed_keys, join_condition, "left_anti")
        return unchanged_df.unionByName(
            merge_deltas(base_df.join(changed_keys, join_condition, "left_semi"))
        )

    def _tidy(self, active_batches: dict[BatchFolder, list[int]]) -> None:
        latest_id = active_batches[self._batches][-1]
        for folder, batch_ids in active_batches.items():
            folder.retire(before=min(batch_ids, default=latest_id))
        # Compact the batches and any full lower tiers into the first tier with spare capacity.
        tier = next(
            (
                tier
                for tier in self._tiers
                if len(active_batches[tier]) < self._tidy_every
            ),
            None,
        )
        # Defer full compaction until the deltas exceed the base table's size to amortize its cost.
        base_df, delta_dfs = self._parts(before=latest_id + 1)
        if not tier or (
            self.keys
            and sum(map(estimated_bytes, delta_dfs)) > estimated_bytes(base_df)
        ):
            self.compact(before=latest_id + 1)
        else:
            source_folders = [self._batches, *self._tiers[: self._tiers.index(tier)]]
            versions_df = union_by_name(
                *(
                    self._versions(folder, active_batches[folder])
                    for folder in source_folders
                )
            )
            tier.commit(
                versions_df.withColumnRenamed("batch_id", "written_by"), latest_id
            )

    def compact(self, before: int | None = None) -> None:
        """Write a full snapshot so that reads no longer need the seed or the batches it covers."""
        batch_ids = self._batches.batch_ids(before)
        if batch_ids:
            latest_id = batch_ids[-1]
            self._compacted.commit(
                self.read(before=latest_id + 1), latest_id, keep_empty=True
            )
