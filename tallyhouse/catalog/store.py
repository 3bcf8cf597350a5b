"""Versioned summary tables on plain parquet, published atomically.

Parquet folders have no ``MERGE``, ``DELETE`` or transactions, and a table
cannot be overwritten while the same job reads it. Each table in a store is
therefore a folder of immutable versions plus a log:

    <root>/<table>/v00000003-<id>/   rows written by one change
    <root>/<table>/_log/version=N/   one small parquet file per change
    <root>/<table>/_log_checkpoint/  every 100 changes, all entries so far in one file

A log entry names only the folders that its change added and those it took
out; the folders of a version follow from the entries up to it. An append adds
one folder with the new rows, so appending never rewrites stored rows, and the
log grows by the same few bytes however long the table's history is.

A change writes a whole new version folder, checks it (key rules, row count)
and only then appends its log entry. The log entry is the commit: readers
take the newest version the log names, so they see the old table or the new
one, never a mix, and a run that dies before its log entry leaves the table
as it was. Log entries also carry the batch id (a run date, a micro-batch) so
a retried run can tell it was already applied.

A drop is a log entry too. ``free`` removes the folders that this store object
wrote itself and that no reader needs any more: replaced versions, dropped
tables, attempts that failed. What earlier processes left behind is only
listed, by ``leftovers``, for the owner of the storage to remove. One writer
per table at a time is assumed, as with a daily scheduled job.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

from tallyhouse.catalog.spec import TableSpec, conform
from tallyhouse.operators.checks import key_violations, orphan_keys
from tallyhouse.operators.merge import merge_additive

LOG_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("action", StringType()),
    StructField("batch_id", StringType()),
    StructField("path", StringType()),
    StructField("schema_json", StringType()),
    StructField("row_count", LongType()),
    StructField("committed_at", TimestampType()),
])

#: A log checkpoint: every entry up to and including version ``upto``.
CHECKPOINT_SCHEMA = StructType([*LOG_SCHEMA.fields, StructField("upto", LongType())])


_PART = "_part"


def _partition_of(folder: str) -> str | None:
    """The partition value a folder holds, for folders written by ``add_to_partitions``."""
    leaf = folder.rstrip("/").rsplit("/", 1)[-1]
    return leaf[len(_PART) + 1:] if leaf.startswith(_PART + "=") else None


class TableMissing(LookupError):
    pass


class TableExists(RuntimeError):
    pass


class KeyViolation(ValueError):
    pass


@dataclass(frozen=True)
class StagedVersion:
    """A written, checked, not yet published version.

    ``path`` is JSON: a list of all its folders, or what it adds to and takes from the version before.
    """

    table: str
    version: int
    path: str
    schema: StructType
    row_count: int | None


class SummaryStore:
    """Tables under one root folder (shared storage), each with versions and a log.

    ``checkpoint_every`` sets how many log entries are written between log
    checkpoints (readers start from the newest checkpoint).
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint_every = checkpoint_every
        # Log entries read so far, per table. The store assumes one writer per
        # table, so after the first read it keeps the entries it commits itself
        # instead of listing the log folder again for every question.
        self._entries: dict[str, list[dict]] = {}
        # Folders this object began to write, with their tables.
        self._made: list[tuple[str, str]] = []

    # -- log -------------------------------------------------------------
    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def _checkpoint_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log_checkpoint"

    def history(self, table: str) -> DataFrame:
        """The table's log, one row per change (empty if the table never existed)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _log(self, table: str) -> list[dict]:
        """The log entries as dicts, read once per table: the newest checkpoint plus later entries.

        Entries are stored one folder per version, so the entries after the
        checkpoint are found by partition pruning without reading the rest.
        """
        if table not in self._entries:
            entries, upto = [], None
            try:
                checkpoints = self.spark.read.schema(CHECKPOINT_SCHEMA).parquet(self._checkpoint_path(table))
                upto = checkpoints.agg(F.max("upto")).collect()[0][0]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                checkpoints = None
            if upto is not None:
                entries = [r.asDict() for r in checkpoints.where(F.col("upto") == upto).drop("upto").collect()]
            newer = self.history(table)
            if upto is not None:
                newer = newer.where(F.col("version") > upto)
            entries += [r.asDict() for r in newer.collect()]
            self._entries[table] = sorted(entries, key=lambda e: e["version"])
        return self._entries[table]

    def load(self, *tables: str) -> None:
        """Read the logs of ``tables`` now (e.g. before changing several tables from parallel threads).

        Different tables may then be changed concurrently from one process;
        one table is changed by one writer at a time.
        """
        for table in tables:
            self._log(table)

    def refresh(self, table: str | None = None) -> None:
        """Forget cached log entries (after another process changed the table)."""
        if table is None:
            self._entries.clear()
        else:
            self._entries.pop(table, None)

    def _latest(self, table: str):
        log = self._log(table)
        return log[-1] if log else None

    def _append_log(self, table: str, version: int, action: str, batch_id: str | Sequence[str] | None,
                    path: str | None, schema: StructType | None, row_count: int | None) -> None:
        """Add the entry of one change; several batch ids get an entry each, in one write."""
        batch_ids = [str(b) for b in batch_id] if isinstance(batch_id, (list, tuple)) else [None if batch_id is None else str(batch_id)]
        entry = (version, action, None, path, schema.json() if schema else None, row_count,
                 dt.datetime.now(dt.timezone.utc))
        # Literal rows built in the JVM: no Python rows to serialise, a one-task write.
        row = self.spark.range(1).select(
            *[(F.explode(F.array(*map(F.lit, batch_ids)).cast("array<string>")) if f.name == "batch_id" else F.lit(v).cast(f.dataType)).alias(f.name)
              for v, f in zip(entry, LOG_SCHEMA.fields)])
        row.write.mode("append").partitionBy("version").parquet(self._log_path(table))
        log = self._log(table)
        log += [{**dict(zip(LOG_SCHEMA.fieldNames(), entry)), "batch_id": b} for b in batch_ids]
        if self.checkpoint_every and version % self.checkpoint_every == 0:
            # Every so many changes, all entries so far in one file: readers start from there.
            snapshot = self.spark.createDataFrame([(*[e[f] for f in LOG_SCHEMA.fieldNames()], version) for e in log],
                                                  CHECKPOINT_SCHEMA)
            snapshot.coalesce(1).write.mode("append").partitionBy("upto").parquet(self._checkpoint_path(table))

    def _versions(self, table: str, newest: int = 1) -> list[list[str]]:
        """The folders of the newest versions that readers can still find, last one last."""
        log = self._log(table)
        wanted = set(sorted({e["version"] for e in log})[-newest:])
        folders: dict[str, None] = {}
        found: dict[int, list[str]] = {}
        for e in log:
            if e["action"] == "drop":
                folders, found = {}, {}
                continue
            change = json.loads(e["path"])
            if isinstance(change, list):
                folders = dict.fromkeys(change)
            else:
                for old in change["out"]:
                    folders.pop(old, None)
                folders.update(dict.fromkeys(change["in"]))
            if e["version"] in wanted:
                found[e["version"]] = list(folders)
        return list(found.values())

    # -- storage ---------------------------------------------------------
    def _new_folder(self, table: str, version: int) -> str:
        folder = f"{self.root}/{table}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        self._made.append((table, folder))
        return folder

    def _is_needed(self, folder: str, table: str, keep: int) -> bool:
        return any(f == folder or f.startswith(folder + "/") for folders in self._versions(table, keep) for f in folders)

    def free(self, keep: int = 2) -> list[str]:
        """Remove the folders this object wrote that none of a table's ``keep`` newest versions names.

        Call it between changes, not during one. A reader that opened the
        version before the newest can finish with the default of two.
        """
        freed = [(table, folder) for table, folder in self._made if not self._is_needed(folder, table, keep)]
        for _, folder in freed:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made = [made for made in self._made if made not in freed]
        return [folder for _, folder in freed]

    def leftovers(self, table: str, keep: int = 2) -> list[str]:
        """Folders in the table's storage that none of its ``keep`` newest versions names; nothing is removed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        folders = [f"{self.root}/{table}/{name}" for name in sorted(names) if name.startswith("v")]
        return [folder for folder in folders if not self._is_needed(folder, table, keep)]

    # -- reading ---------------------------------------------------------
    def exists(self, table: str) -> bool:
        last = self._latest(table)
        return last is not None and last["action"] != "drop"

    def read(self, table: str) -> DataFrame:
        """The current version of ``table``."""
        last = self._latest(table)
        if last is None or last["action"] == "drop":
            raise TableMissing(f"table {table!r} does not exist in {self.root}")
        schema = StructType.fromJson(json.loads(last["schema_json"]))
        return self.spark.read.schema(schema).parquet(*self.folders(table))

    def folders(self, table: str) -> list[str]:
        """The folders that hold the current version, none if the table does not exist."""
        return self._versions(table)[-1] if self.exists(table) else []

    def register_views(self, *tables: str) -> None:
        """Expose the current versions as temporary views, for ``spark.sql`` queries by table name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        if self.exists(spec.name):
            return self.read(spec.name)
        return self.spark.createDataFrame([], spec.struct)

    def applied_ids(self, table: str) -> set[str]:
        """Batch ids published since the table was last created."""
        applied: set[str] = set()
        for e in self._log(table):
            if e["action"] in ("create", "drop"):
                applied.clear()
            elif e["action"] == "publish" and e["batch_id"] is not None:
                applied.add(e["batch_id"])
        return applied

    def is_applied(self, table: str, batch_id: str) -> bool:
        """Whether a change with ``batch_id`` was published since the table was last created."""
        return str(batch_id) in self.applied_ids(table)

    def applied_batches(self, table: str) -> DataFrame:
        """Batch ids applied to the table, in publish order."""
        return (self.history(table).where(F.col("action") == "publish")
                .where(F.col("batch_id").isNotNull()).select("version", "batch_id", "committed_at")
                .orderBy("version"))

    # -- writing ---------------------------------------------------------
    def _check_key(self, table: str, rows: DataFrame, key: list[str], existing: DataFrame | None = None,
                   null_key: bool = False) -> int:
        """Raise ``KeyViolation`` if ``rows`` repeat a key, hold a null key, or reuse one of ``existing``.

        Returns the number of rows. One aggregation over the key columns; an
        append additionally anti-checks the new keys against the stored ones.
        """
        has_null = F.lit(False)
        if not null_key:
            for k in key:
                has_null = has_null | F.col(k).isNull()
        stats = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                      F.count(F.when((F.col("n") > 1) | has_null, 1)).alias("bad"))
                 .collect()[0])
        if stats["bad"]:
            examples = [r.asDict() for r in key_violations(rows, key).limit(5).collect()]
            raise KeyViolation(f"{table}: key {key} violated by {stats['bad']} keys, e.g. {examples}")
        if existing is not None:
            on = [rows[k].eqNullSafe(existing[k]) for k in key] if null_key else key
            clash = rows.select(*key).join(existing.select(*key), on, "left_semi").limit(5).collect()
            if clash:
                raise KeyViolation(f"{table}: keys already present, e.g. {[r.asDict() for r in clash]}")
        return stats["rows"]

    def stage(self, table: str, df: DataFrame, spec: TableSpec | None = None, append: bool = False,
              check_key: bool = True, unique_by_construction: bool = False,
              references: dict[str, tuple[DataFrame, str]] | None = None) -> StagedVersion:
        """Write ``df`` as the next version of ``table`` and check it; nothing is published yet.

        With ``append`` the new version is the current one plus a new folder
        holding ``df``: only the new rows are written. Writing first and
        checking the written files means the input lineage is computed once;
        the check reads back only the key columns. ``unique_by_construction``
        (the rows come from a ``groupBy`` on the key) skips that read-back:
        a null key then fails the write itself, so nothing is published.
        ``references`` maps a column to ``(parent, parent_key)``: a non-null
        value naming no parent row is refused (``REFERENCES``).
        """
        if spec is not None:
            df = conform(df, spec)
        inline = bool(unique_by_construction and spec is not None and spec.key and check_key)
        if inline and not spec.null_key:
            df = df.select(*[
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}: null key {c}"))).otherwise(F.col(c)).alias(c)
                if c in spec.key else F.col(c) for c in df.columns])
        last = self._latest(table)
        version = (last["version"] + 1) if last is not None else 1
        folder = self._new_folder(table, version)
        df.write.mode("errorifexists").parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        previous = self.folders(table) if append else []
        key = list(spec.key) if (spec is not None and check_key and not inline) else []
        row_count = None  # known only where the key check counts the rows anyway
        if key:
            existing = self.spark.read.schema(df.schema).parquet(*previous) if previous else None
            row_count = self._check_key(table, written, key, existing, null_key=spec.null_key)
        for column, (parent, parent_key) in (references or {}).items():
            dangling = orphan_keys(written, parent, column, parent_key).limit(5).collect()
            if dangling:
                raise KeyViolation(f"{table}: {column} names no {parent_key} in its parent, "
                                   f"e.g. {[r[0] for r in dangling]}")
        if previous and row_count is not None:
            row_count += last["row_count"] or 0
        change = {"in": [folder], "out": []} if previous else [folder]
        return StagedVersion(table, version, json.dumps(change), df.schema, row_count)

    def commit(self, staged: StagedVersion, batch_id: str | Sequence[str] | None = None, action: str = "publish") -> None:
        """Publish a staged version: one write to the log, after which readers see it.

        A list of batch ids records all of them as applied by this change.
        """
        self._append_log(staged.table, staged.version, action, batch_id, staged.path, staged.schema, staged.row_count)

    def publish(self, table: str, df: DataFrame, spec: TableSpec | None = None, batch_id: str | Sequence[str] | None = None,
                action: str = "publish", append: bool = False, check_key: bool = True,
                unique_by_construction: bool = False,
                references: dict[str, tuple[DataFrame, str]] | None = None) -> StagedVersion:
        staged = self.stage(table, df, spec, append=append, check_key=check_key,
                            unique_by_construction=unique_by_construction, references=references)
        self.commit(staged, batch_id, action)
        return staged

    def create(self, spec: TableSpec, if_exists: str = "error") -> bool:
        """``CREATE TABLE [IF NOT EXISTS]``: an empty table; ``if_exists`` is error, ignore or replace."""
        return self.create_as(spec.name, self.spark.createDataFrame([], spec.struct), spec, if_exists)

    def create_as(self, table: str, df: DataFrame, spec: TableSpec | None = None, if_exists: str = "ignore") -> bool:
        """``CREATE TABLE [IF NOT EXISTS] t AS SELECT``. Returns whether the table was (re)written.

        ``ignore`` keeps an existing table as it is (a report created once stays
        frozen at its first run); ``replace`` swaps in the new rows atomically.
        """
        if if_exists not in ("error", "ignore", "replace"):
            raise ValueError("if_exists must be error, ignore or replace")
        if self.exists(table):
            if if_exists == "error":
                raise TableExists(f"table {table!r} already exists")
            if if_exists == "ignore":
                return False
        self.publish(table, df, spec, action="create")
        return True

    def append(self, spec: TableSpec, rows: DataFrame, batch_id: str | Sequence[str] | None = None,
               check_key: bool = True, references: dict[str, tuple[DataFrame, str]] | None = None) -> StagedVersion:
        """``INSERT INTO``: add rows cast to the table's types, writing only the new rows.

        With ``check_key`` the new rows must not repeat a key, hold a null key
        or reuse a stored key; otherwise nothing is published.
        """
        if not self.exists(spec.name):
            self.create(spec)
        return self.publish(spec.name, rows, spec, batch_id, append=True, check_key=check_key,
                            references=references)

    def replace(self, spec: TableSpec, rows: DataFrame, batch_id: str | None = None) -> StagedVersion:
        """``DELETE FROM t; INSERT INTO t SELECT``: new contents, even when ``rows`` is empty."""
        return self.publish(spec.name, rows, spec, batch_id)

    def add(self, spec: TableSpec, delta: DataFrame, batch_id: str | None = None, strict: bool = True,
            references: dict[str, tuple[DataFrame, str]] | None = None) -> bool:
        """Additive upsert of ``delta`` into the table, once per ``batch_id``.

        Returns False without writing when ``batch_id`` was already applied,
        so a retried or repeated run changes nothing. ``strict`` chooses the
        null rule of the sums (see ``operators.merge.merge_additive``).
        """
        if batch_id is not None and self.is_applied(spec.name, batch_id):
            return False
        target = self.read_or_empty(spec)
        merged = merge_additive(target, conform(delta, spec), list(spec.key), spec.measures, strict=strict)
        # The merge is a groupBy on the key, so keys are unique; only a null key can break the rule.
        self.publish(spec.name, merged, spec, batch_id, unique_by_construction=True, references=references)
        return True

    def add_to_partitions(self, spec: TableSpec, delta: DataFrame, partition_col: str, batch_id: str | None = None,
                          strict: bool = True) -> bool:
        """Additive upsert that rewrites only the partitions ``delta`` touches.

        The table is kept as one folder per value of ``partition_col`` (a date,
        say). A change reads the touched partitions, merges the delta into them,
        writes them as new folders and publishes a version naming those plus
        the untouched folders of the previous version -- so a late row changes
        its own date and nothing else is read or written. Once per
        ``batch_id``, like :meth:`add`.
        """
        if batch_id is not None and self.is_applied(spec.name, batch_id):
            return False
        if not self.exists(spec.name):
            self.create(spec)
        last = self._latest(spec.name)
        folders_now = self.folders(spec.name)
        current = {_partition_of(f): f for f in folders_now if _partition_of(f) is not None}
        # Folders holding the whole table (its first version, or a compacted one) are folded
        # into per-partition folders by this change: all their partitions count as touched.
        loose = [f for f in folders_now if _partition_of(f) is None]
        loose_rows = self.spark.read.schema(spec.struct).parquet(*loose) if loose else None
        delta = conform(delta, spec)
        # One value per touched partition (e.g. the dates of one batch): bounded metadata.
        values = delta.select(partition_col)
        if loose_rows is not None:
            values = values.unionByName(loose_rows.select(partition_col))
        touched = sorted({r[0].isoformat() if hasattr(r[0], "isoformat") else str(r[0])
                          for r in values.distinct().collect()})
        if "None" in touched:
            raise KeyViolation(f"{spec.name}: null {partition_col} cannot name a partition")
        old_folders = [current[v] for v in touched if v in current]
        target = (self.spark.read.schema(spec.struct).parquet(*old_folders) if old_folders
                  else self.spark.createDataFrame([], spec.struct))
        if loose_rows is not None:
            target = target.unionByName(loose_rows)
        merged = merge_additive(target, delta, list(spec.key), spec.measures, strict=strict)
        version = last["version"] + 1
        folder = self._new_folder(spec.name, version)
        part = F.col(partition_col).cast("string").alias(_PART)
        (merged.select(*merged.columns, part).repartition(_PART)
         .write.mode("errorifexists").partitionBy(_PART).parquet(folder))
        change = {"in": [f"{folder}/{_PART}={v}" for v in touched], "out": old_folders + loose}
        self._append_log(spec.name, version, "publish", batch_id, json.dumps(change), merged.schema, None)
        return True

    def compact(self, table: str, spec: TableSpec | None = None, files: int | None = None) -> StagedVersion:
        """Rewrite the current version as one folder (same rows), e.g. after many appends.

        Appends and per-date rewrites leave a version spread over many folders;
        reading it then lists every one. Compacting writes the rows once more,
        into ``files`` files if given, and publishes that as the next version.
        The old folders stay in place, for readers that still hold them, until ``free`` removes them.
        """
        current = self.read(table)
        if files:
            current = current.repartition(files)
        staged = self.stage(table, current, spec, check_key=False)
        self.commit(staged, None, action="compact")
        return staged

    def drop(self, table: str, if_exists: bool = False) -> bool:
        """``DROP TABLE [IF EXISTS]``. Readers no longer find the table; ``free`` then removes its files."""
        last = self._latest(table)
        if last is None or last["action"] == "drop":
            if if_exists:
                return False
            raise TableMissing(f"table {table!r} does not exist in {self.root}")
        self._append_log(table, last["version"] + 1, "drop", None, None, None, None)
        return True

