"""A store of named datasets with atomic multi-dataset commits.

Spark writes every dataset to a new folder under the store's root. A *release* is a small, numbered
manifest under ``<root>/_releases`` that lists the folders of each dataset. Readers use the latest
release, so they never see partial output from a failed job. Job progress (offsets, batch numbers)
is committed in the same manifest, which makes reruns idempotent.

Updates are written as delta folders and merged on read. The cost of an update is thus proportional
to its size, and a dataset is only rewritten once its deltas are comparable in size to its base.

A store supports one writer at a time. Old folders are never deleted; see ``Store.unreferenced``.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from aerostrata import limits
from aerostrata.operators.grouped import top_n_per_key
from aerostrata.scratch import new_scratch_path
from aerostrata.session import parallel_map
from aerostrata.sources.files import PARQUET_COMPRESSION_OPTIONS, FileSystem

_SLICE = "slice"
# Tombstone column: true for a change that deletes its key.
DELETED = "_deleted"


def _filter_slice_folders(folders: Sequence[str], slices: Collection) -> list[str]:
    partition_names = {f"{_SLICE}={value}" for value in slices}
    return [
        folder for folder in folders if folder.rpartition("/")[2] in partition_names
    ]


class MissingDataset(LookupError):
    """Raised when the store has no dataset with the requested name."""


class Release:
    """A consistent snapshot of the datasets and the job progress committed with them."""

    def __init__(self, store: "Store", state: dict):
        self.store = store
        self.number: int = state.get("number", 0)
        self.datasets: dict[str, dict] = state.get("datasets", {})
        self.progress: dict = state.get("progress", {})

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def folders(self, name: str, slices: Collection | None = None) -> list[str]:
        """Return the base folders of a dataset or of the given partitions, excluding deltas."""
        if name not in self:
            raise MissingDataset(f"no dataset {name!r} in {self.store.root}")
        folders = self.datasets[name]["folders"]
        if slices is not None:
            folders = _filter_slice_folders(folders, slices)
        return [f"{self.store.root}/{folder}" for folder in folders]

    def version(self, name: str) -> str:
        """Return a version string that changes on every overwrite or upsert of a dataset."""
        dataset = self.datasets[name]
        return "".join((dataset.get("changes") or dataset["folders"])[-1:])

    def read(self, name: str, slices: Collection | None = None) -> DataFrame:
        """Read a dataset or the given partitions. Key filters are pushed down to all its files."""
        base = self._load(name, self.folders(name, slices))
        if not self.datasets[name].get("changes"):
            return base
        key = self.datasets[name]["key"]
        changes = self._changes(name)
        # Without ordering columns, a change always supersedes the base row.
        matched = (
            base.join(changes, key, "semi")
            if self.datasets[name]["order"]
            else base.limit(0)
        )
        versions = matched.unionByName(changes, allowMissingColumns=True)
        latest = self._latest(name, versions).filter(~col(DELETED).eqNullSafe(True))
        unchanged = base.join(changes, key, "anti")
        return unchanged.select(base.columns).union(latest.select(base.columns))

    def _changes(self, name: str) -> DataFrame:
        folders = [
            f"{self.store.root}/{folder}" for folder in self.datasets[name]["changes"]
        ]
        return self._load(name, folders, (DELETED, "boolean"), ("_change_no", "long"))

    def _latest(self, name: str, versions: DataFrame) -> DataFrame:
        dataset = self.datasets[name]
        # Unlike a max over whole rows, ranking allows column pruning before the shuffle.
        ordering = [desc(column) for column in (*dataset["order"], "_change_no")]
        return top_n_per_key(versions, dataset["key"], ordering, 1, "_place").drop(
            "_place"
        )

    def _load(
        self, name: str, folders: list[str], *extra_columns: tuple[str, str]
    ) -> DataFrame:
        dataset = self.datasets[name]
        schema = StructType.fromJson(dataset["schema"])
        for column in extra_columns:
            schema.add(*column)
        reader = self.store.spark.read.schema(schema).format(dataset["format"])
        return reader.option("recursiveFileLookup", True).load(folders)


class Draft(Release):
    """An uncommitted release with read-your-writes semantics.

    Different datasets may be written from different threads.
    """

    def __init__(self, store: "Store", state: dict, run_id: str | None):
        super().__init__(store, state)
        self.run_id = run_id
        self.steps_saved: int = state.get("steps_saved", 0)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        slice_by: Column | None = None,
        format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Overwrite a dataset with ``rows`` and return them read back from storage.

        ``slice_by`` partitions the output into folders that can be read or replaced individually.
        ``options`` are passed to Spark's writer.
        """
        self._set(
            name, rows, self._write(name, rows, slice_by, format, **options), format
        )
        return self.read(name)

    def replace_all(self, datasets: dict[str, DataFrame], **options) -> None:
        """Overwrite several datasets concurrently."""
        parallel_map(
            self.store.spark,
            lambda name: self.replace(name, datasets[name], **options),
            datasets,
        )

    def append(
        self, name: str, rows: DataFrame, *, slice_by: Column | None = None
    ) -> DataFrame:
        """Append ``rows`` to a dataset, creating it if needed, and return them as stored."""
        appended = self.replace_slices(name, rows, slice_by, ())
        self._fold_small_folders(name, slice_by)
        return appended

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert ``rows`` by ``key`` without reading the dataset, creating it if needed.

        Keys must be unique and non-null. An existing row is kept if its ``order`` columns are
        greater. A row whose optional ``DELETED`` column is true is a tombstone that deletes its
        key. Returns the non-tombstone rows as written, even those superseded by an existing row.
        """
        updates = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))
        )
        updates = updates.sortWithinPartitions(*key)
        if name not in self:
            return self.replace(name, updates.filter(~col(DELETED)).drop(DELETED))
        dataset = self.datasets[name]
        change_no = dataset.get("change_no", 0) + 1
        added = self._write(
            name, updates.withColumn("_change_no", lit(change_no).cast("long"))
        )
        changes = dataset.get("changes", []) + added
        dataset.update(
            key=list(key), order=list(order), change_no=change_no, changes=changes
        )
        if len(changes) >= limits.FOLD_EVERY:
            self._fold_changes(name)
        written = self._load(
            name, [f"{self.store.root}/{added[0]}"], (DELETED, "boolean")
        )
        return written.filter(~col(DELETED).eqNullSafe(True)).drop(DELETED)

    def drop(self, name: str) -> None:
        """Remove a dataset from this release if it exists, without deleting its files."""
        self.datasets.pop(name, None)

    def replace_slices(
        self, name: str, rows: DataFrame, slice_by: Column | None, slices: Collection
    ) -> DataFrame:
        """Overwrite the partitions in ``slices`` with ``rows``, leaving other files untouched."""
        if name in self and self.datasets[name].get("changes"):
            self.replace(name, self.read(name))
        existing = self.datasets[name]["folders"] if name in self else []
        retained = sorted(set(existing) - set(_filter_slice_folders(existing, slices)))
        added = self._write(name, rows, slice_by)
        self._set(name, rows, retained + added, "parquet")
        return self._load(name, [f"{self.store.root}/{folder}" for folder in added])

    def route(
        self,
        rows: DataFrame,
        target: Column,
        columns: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> None:
        """Overwrite or append to several datasets in one pass, routing each row by ``target``.

        ``columns`` maps each dataset name to its columns.
        """
        added = self._write("-".join(columns), rows, target)
        for name, column_names in columns.items():
            retained = self.datasets[name]["folders"] if append and name in self else []
            self._set(
                name,
                rows.select(*column_names),
                retained + _filter_slice_folders(added, [name]),
                "parquet",
            )
            self._fold_small_folders(name)

    def save_step(self) -> None:
        """Checkpoint the draft without publishing it, so a named run can resume after a restart."""
        self.steps_saved += 1
        if self.run_id:
            manifest_path = (
                f"_drafts/{self.run_id}/{self.number:012d}-{self.steps_saved:03d}.json"
            )
            self._record(manifest_path, steps_saved=self.steps_saved)

    def publish(self) -> None:
        """Commit this release. Fails if another writer has published since the draft began."""
        # Three digits per folder level keep directory listings short for any number of releases.
        self._record(f"_releases/{self.number:011,d}.json".replace(",", "/"))

    def _fold_small_folders(self, name: str, slice_by: Column | None = None) -> None:
        """Compact the smaller half of a dataset's folders once appends have created too many."""
        folders = self.datasets[name]["folders"]
        if len(folders) >= limits.FOLD_EVERY:
            by_size = sorted(folders, key=self._size)
            cutoff = len(folders) // 2 + 1
            rows = self._load(
                name, [f"{self.store.root}/{folder}" for folder in by_size[:cutoff]]
            )
            compacted = self._write(name, rows.hint("rebalance"), slice_by)
            self._set(name, rows, by_size[cutoff:] + compacted, "parquet")

    def _fold_changes(self, name: str) -> None:
        """Compact the deltas into one folder, or into the base once they reach half its size."""
        dataset = self.datasets[name]

        def cluster_by_key(rows: DataFrame) -> DataFrame:
            return rows.repartitionByRange(*dataset["key"]).sortWithinPartitions(
                *dataset["key"]
            )

        if 2 * self._size(*dataset["changes"]) >= self._size(*dataset["folders"]):
            self.replace(name, cluster_by_key(self.read(name)))
        else:
            latest = self._latest(name, self._changes(name))
            dataset["changes"] = self._write(name, cluster_by_key(latest))

    def _size(self, *folders: str) -> int:
        return sum(
            self.store.files.size(f"{self.store.root}/{folder}") for folder in folders
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        slice_by: Column | None = None,
        format: str = "parquet",
        **options: str,
    ) -> list[str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if format == "parquet":
            options = PARQUET_COMPRESSION_OPTIONS | options
        if slice_by is None:
            rows.write.save(path, format, **options)
            return [folder]
        rows.withColumn(_SLICE, slice_by).write.partitionBy(_SLICE).save(
            path, format, **options
        )
        return [
            f"{folder}/{entry}"
            for entry in self.store.files.matching(f"{path}/{_SLICE}=*")
        ]

    def _set(self, name: str, rows: DataFrame, folders: list[str], format: str) -> None:
        schema = rows.schema.jsonValue()
        self.datasets[name] = {"format": format, "schema": schema, "folders": folders}

    def _record(self, path: str, **extra_state) -> None:
        state = {
            "number": self.number,
            "datasets": self.datasets,
            "progress": self.progress,
        }
        self.store.files.create_text(
            f"{self.store.root}/{path}", json.dumps(state | extra_state)
        )


class Store:
    """A dataset store at ``root``, which defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "store")).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def latest(self) -> Release:
        """Return the latest release. Reuse it to read several datasets from the same snapshot."""
        return Release(self, self._last_state("_releases", "[0-9]*"))

    def read(self, name: str, slices: Collection | None = None) -> DataFrame:
        """Read a dataset from the latest release."""
        return self.latest().read(name, slices)

    def draft(self, run_id: str | None = None) -> Draft:
        """Start the next release, or resume the draft checkpointed by ``run_id``."""
        state = self._last_state("_releases", "[0-9]*")
        number = state.get("number", 0) + 1
        checkpoint = run_id and self._last_state(
            f"_drafts/{run_id}", f"{number:012d}-*.json"
        )
        return Draft(self, checkpoint or state | {"number": number}, run_id)

    @contextmanager
    def release(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def replace(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite one dataset in its own release and return it as stored."""
        with self.release() as draft:
            return draft.replace(name, rows, **options)

    def unreferenced(self) -> list[str]:
        """List folders the latest release does not reference, for a retention policy to delete."""
        datasets = self.latest().datasets
        folder_lists = (
            meta["folders"] + meta.get("changes", []) for meta in datasets.values()
        )
        folders = (folder for folder_list in folder_lists for folder in folder_list)
        referenced = {tuple(folder.split("/")[:2]) for folder in folders}
        return [
            f"{self.root}/{parent}/{entry}"
            for parent in sorted({*datasets, *(parent for parent, _ in referenced)})
            for entry in self.files.matching(f"{self.root}/{parent}/*")
            if (parent, entry) not in referenced
        ]

    def _last_state(self, folder: str, pattern: str) -> dict:
        names = self.files.matching(f"{self.root}/{folder}/{pattern}")
        for name in sorted(
            names, key=lambda name: (name.isdigit(), name), reverse=True
        ):
            if name.endswith(".json"):
                return json.loads(self.files.read_text(f"{self.root}/{folder}/{name}"))
            if state := self._last_state(f"{folder}/{name}", pattern):
                return state
        return {}
