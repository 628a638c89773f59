"""Named, partitioned Parquet tables under one root folder, with atomic multi-table commits.

Plain Parquet supports neither MERGE nor atomic overwrites, so changes are copy-on-write: affected partitions are
written to a new folder, and a small, atomically created pointer file records the location of every partition. Reading
a table is a plain scan. Readers see either all of a transaction's writes or none. Data files are never overwritten or
deleted, and only one writer is supported at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foyer.functions.dates import to_utc
from foyer.operators.changes import Delta
from foyer.operators.frames import RowFilter, aggregate, all_rows, project
from foyer.operators.joins import BitSet, filter_by_hash
from foyer.sources.folders import Folder
from foyer.sources.scratch import materialize, get_checkpoint_folder

REFRESHED_AT = "refreshed_at"

# Key in `marks` that maps each table kept in sync with the raw table to its reporting date.
MAINTAINED = "maintained"

# Column type -> (partition expression template, config key that sets its size for new tables, default size).
PARTITIONING = {
    "bigint": ("{column} DIV {size}", "spark.foyer.idsPerPartition", 2**24),
    "date": ("unix_date({column}) DIV {size}", "spark.foyer.daysPerPartition", 128),
    "string": ("pmod(xxhash64(trim({column})), {size})", "spark.foyer.keyBuckets", 4),
}
# This column holds another table's id range numbers, so its values are used directly as partition values.
ID_RANGE = "id_range"

# Rows expand about 10x when decoded from Parquet. A task that reads about this much can sort without spilling.
TASK_BYTES = 16 << 20
MAX_SCANS = 32
# Rows are shuffled before a partitioned write if a task would otherwise write more files than this, or if the
# partitions' total size is small enough that each should be a single file.
MAX_FILES_PER_TASK = 32
SMALL_SIZE_THRESHOLD_BYTES = 1 << 20

# A broadcast key takes about 100 bytes per column in memory, but Spark estimates from its much smaller Parquet size.
MAX_BROADCAST_VALUES = 1_000_000
# Caps the Bloom filter built by `hold_sieve` at 2**18 words, regardless of the number of keys.
SIEVE_SLOTS = 2**24


def with_write_timestamp(rows: DataFrame, column: str = REFRESHED_AT) -> DataFrame:
    """Add a column with the write timestamp in UTC."""
    return project(rows, "*", **{column: to_utc("current_timestamp()")})


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types, partition expressions by source column, and partition folders.

    A partition is named by its values, e.g. '0/3'. The partition named '' may contain any row. `sizes` holds the
    size in bytes of the other partitions, where known.
    """

    columns: dict[str, str]
    layout: dict[str, str]
    folders: dict[str, str]
    sizes: dict[str, int] = field(default_factory=dict)

    @property
    def levels(self) -> dict[str, str]:
        """The derived partition columns, mapped to their SQL expressions."""
        return {f"part{level}": expr for level, expr in enumerate(self.layout.values())}

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns (`levels`) without shuffling."""
        return project(rows, "*", **self.levels)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance, so small partitions get one file and large ones span many tasks."""
        return (
            self.labelled(rows).hint("rebalance", *self.levels) if self.layout else rows
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns, rebalancing only if a narrow scan shows a task would write too many files."""
        task_partitions = project(
            rows, task="spark_partition_id()", **self.levels
        ).distinct()
        tasks_over_limit = aggregate(
            task_partitions, ["task"], files="count(*)"
        ).filter(f"files > {MAX_FILES_PER_TASK}")
        return (
            self.labelled(rows)
            if self.layout and tasks_over_limit.isEmpty()
            else self.dealt(rows)
        )

    def scans(self, partitions: Sequence[str], num_cores: int) -> list[list[str]]:
        """Group partition folders into scans of about TASK_BYTES per core, since Spark splits each scan evenly."""
        sizes = [self.sizes.get(partition, 0) for partition in partitions]
        scan_bytes = max(TASK_BYTES * num_cores, sum(sizes) // MAX_SCANS)
        groups = defaultdict(list)
        for partition, offset in zip(partitions, accumulate(sizes, initial=0)):
            groups[offset // scan_bytes].append(self.folders[partition])
        return list(groups.values()) or [[]]


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit, along with the job progress metadata in `marks`."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, StoredTable]
    marks: dict[str, Any]

    def read(self, name: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self.tables:
            raise KeyError(f"The warehouse in {self.root} has no table {name}")
        table = self.tables[name]
        selected_partitions = list(table.folders) if partitions is None else partitions
        schema = ", ".join(
            f"{column} {sql_type}" for column, sql_type in table.columns.items()
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        scans = table.scans(
            selected_partitions, self.spark.sparkContext.defaultParallelism
        )
        return reduce(
            DataFrame.union,
            (reader.parquet(*map(self._location, folders)) for folders in scans),
        )

    def partitions_of(self, name: str, keys: DataFrame) -> list[str]:
        """Return the partitions that may contain `keys`, pruning on the partitioning columns present in `keys`."""
        table = self.tables[name]
        levels = {
            level: expr
            for level, (column, expr) in enumerate(table.layout.items())
            if column in keys.columns
        }
        if not levels or not any(table.folders):
            return list(table.folders)
        targets = set(
            map(tuple, keys.selectExpr(*levels.values()).distinct().collect())
        )
        return [
            p
            for p in table.folders
            if not p or tuple(int(p.split("/")[level]) for level in levels) in targets
        ]

    def rows_of(self, name: str, keys: DataFrame, /, **key_exprs: str) -> DataFrame:
        """Read the rows matching `keys`, with partition pruning. See `semi_join` for the join key expressions."""
        return filter_by_hash(
            self.read(name, self.partitions_of(name, keys)),
            keys,
            "left_semi",
            **key_exprs,
        )

    def folders(self) -> set[str]:
        """Return every folder referenced by this snapshot."""
        return {
            self._location(folder)
            for table in self.tables.values()
            for folder in table.folders.values()
        }

    def serialize(self) -> str:
        """Serialize the snapshot to JSON for the pointer file."""
        return json.dumps(
            {
                "tables": {name: asdict(table) for name, table in self.tables.items()},
                "marks": self.marks,
            }
        )

    def _location(self, folder: str) -> str:
        # Folders registered by `adopt` are URIs. All others are relative to the root so the warehouse can be copied.
        return folder if ":" in folder else f"{self.root}/{folder}"


@dataclass(frozen=True)
class Transaction(Snapshot):
    """A pending commit that reads its own writes. Threads may write to different tables concurrently."""

    scratch: str

    def hold(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `rows` on shared storage for the duration of the transaction."""
        return materialize(rows, self.scratch, partition_by)

    def hold_keys(self, keys: DataFrame) -> DataFrame:
        """Materialize the distinct join keys, hinting a shuffle hash join if there are too many to broadcast."""
        df = self.hold(keys.distinct())
        return (
            df.hint("shuffle_hash")
            if df.count() * len(df.columns) > MAX_BROADCAST_VALUES
            else df
        )

    def hold_bits(self, rows: DataFrame, value_expr: str) -> BitSet:
        """Materialize a bitset of the values of `value_expr` in `rows`."""
        return BitSet(value_expr, self.hold(BitSet.of(rows, value_expr).words))

    def hold_sieve(self, keys: DataFrame) -> BitSet:
        """Materialize a bounded-size, single-hash Bloom filter of `keys`. Hash collisions cause false positives."""
        bitset = self.hold_bits(
            keys, f"pmod(xxhash64({', '.join(keys.columns)}), {SIEVE_SLOTS})"
        )
        return bitset._replace(words=bitset.words.hint("broadcast"))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        scanned: bool = False,
    ) -> DataFrame:
        """Create or overwrite the table and return its stored rows.

        Set `scanned` for unshuffled file scans: they are read twice and shuffled only to limit the files per task.
        """
        table = self._new_table(rows, partition_by)
        self.tables[name] = self._write(
            name, table, table.placed(rows) if scanned else table.dealt(rows)
        )
        return self.read(name)

    def adopt(
        self, name: str, path: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register existing Parquet files as a table. They are read in place until the first write partitions it."""
        table = self._new_table(
            self.spark.read.schema(schema).parquet(path), partition_by
        )
        self.tables[name] = replace(table, folders={"": Folder(self.spark, path).uri()})

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `rows`, which are read twice. Create the table with `partition_by` if it does not exist."""
        if name not in self.tables:
            self.replace(name, rows, partition_by)
            return
        self.amend(name, self.partitions_of(name, rows), rows)

    def upsert(
        self, name: str, rows: DataFrame, keys: DataFrame, /, **key_exprs: str
    ) -> None:
        """Replace all existing rows matching `keys` with `rows`. `keys` must include every key in `rows`."""
        partitions = self.partitions_of(name, keys)
        self.amend(
            name,
            partitions,
            rows,
            keep=lambda df: filter_by_hash(df, keys, "left_anti", **key_exprs),
        )

    def apply(self, name: str, delta: Delta) -> None:
        """Apply `delta` as an upsert keyed on row id."""
        self.amend(
            name,
            self.partitions_of(name, delta.row_ids),
            delta.rows,
            keep=delta.replaced.others,
        )

    def amend(
        self,
        name: str,
        partitions: Sequence[str],
        rows: DataFrame,
        keep: RowFilter = all_rows,
    ) -> None:
        """Filter `partitions` with `keep` and add `rows`. Retained rows are already partitioned and need no shuffle."""
        table = self.tables[name]
        retained = keep(self.read(name, partitions))
        if "" in partitions or len(partitions) > MAX_FILES_PER_TASK:
            combined = table.placed(retained).unionByName(table.dealt(rows))
        elif (
            sum(table.sizes.get(partition, 0) for partition in partitions)
            > SMALL_SIZE_THRESHOLD_BYTES
        ):
            combined = table.labelled(retained).unionByName(table.dealt(rows))
        else:
            combined = table.dealt(retained.unionByName(rows))
        self._swap(name, partitions, combined)

    def rewrite(self, name: str, partitions: Sequence[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, leaving the files of all other partitions unchanged."""
        self._swap(name, partitions, self.tables[name].dealt(rows))

    def _swap(self, name: str, partitions: Sequence[str], rows: DataFrame) -> None:
        table = self.tables[name]
        overwritten = set(partitions)
        if mismatch := table.columns.items() ^ {
            column for column in rows.dtypes if column[0] not in table.levels
        }:
            raise ValueError(
                f"The rows do not match the columns of {name}: {sorted(mismatch)}"
            )
        retained = {
            partition: folder
            for partition, folder in table.folders.items()
            if partition not in overwritten
        }
        written = self._write(name, table, rows)
        if conflicting_partitions := retained.keys() & written.folders.keys():
            raise ValueError(
                f"The rows reach into other partitions of {name}: {sorted(conflicting_partitions)}"
            )
        sizes = {
            partition: size
            for partition, size in table.sizes.items()
            if partition in retained
        }
        self.tables[name] = replace(
            table, folders=retained | written.folders, sizes=sizes | written.sizes
        )

    def _new_table(self, rows: DataFrame, partition_by: Sequence[str]) -> StoredTable:
        columns, partition_exprs = dict(rows.dtypes), {}
        for column in partition_by:
            template, config_key, default = PARTITIONING[columns[column]]
            size = (
                1
                if column == ID_RANGE
                else int(self.spark.conf.get(config_key, str(default)))
            )
            partition_exprs[column] = template.format(column=column, size=size)
        return StoredTable(columns, partition_exprs, {})

    def _write(self, name: str, table: StoredTable, rows: DataFrame) -> StoredTable:
        """Write `rows`, which must include the partition columns, and return metadata for only the new files."""
        folder = f"{name}/{self.version:010d}-{uuid4().hex[:12]}"
        # Limit the row group size, since a row group cannot be split across tasks.
        writer = rows.write.option("parquet.block.size", TASK_BYTES).option(
            "compression", "zstd"
        )
        if not table.layout:
            writer.parquet(self._location(folder))
            return replace(table, folders={"": folder})
        writer.parquet(self._location(folder), partitionBy=list(table.levels))
        pattern = "/".join(f"{level}=*" for level in table.levels)
        paths = Folder(self.spark, self._location(folder)).descendants(pattern)
        folders = {
            "/".join(
                part.partition("=")[2] for part in path.split("/")
            ): f"{folder}/{path}"
            for path in paths
        }
        sizes = {
            partition: Folder(self.spark, self._location(path)).size()
            for partition, path in folders.items()
        }
        return replace(table, folders=folders, sizes=sizes)


class Warehouse:
    """A folder of tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._last_seen = 0

    def latest_version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Uses exponential search to avoid listing commits."""
        version, step = self._last_seen, 1
        while step:
            if self._commits.has(_pointer_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        version = self.latest_version()
        state = (
            json.loads(self._commits.read_text(_pointer_file_name(version)))
            if version
            else {"tables": {}, "marks": {}}
        )
        tables = {name: StoredTable(**table) for name, table in state["tables"].items()}
        return Snapshot(self.spark, self.root, version, tables, state["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block fails.

        Raises FileExistsError if another job has committed since the transaction started.
        """
        base = self.snapshot()
        initial_state = base.serialize()
        with Folder(self.spark, get_checkpoint_folder(self.spark)).temporary(
            "foyer"
        ) as scratch:
            transaction = Transaction(
                self.spark,
                self.root,
                base.version + 1,
                base.tables,
                base.marks,
                scratch,
            )
            yield transaction
        if transaction.serialize() != initial_state:
            self._commits.publish_text(
                _pointer_file_name(transaction.version), transaction.serialize()
            )

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite one table, adding a refresh timestamp, and return its stored rows."""
        with self.transaction() as transaction:
            if name in transaction.marks.get(MAINTAINED, {}):
                raise ValueError(
                    f"{name} follows this warehouse's raw table; rebuild it instead"
                )
            return transaction.replace(name, with_write_timestamp(rows), partition_by)


def _pointer_file_name(version: int) -> str:
    return f"{version:010d}.json"
