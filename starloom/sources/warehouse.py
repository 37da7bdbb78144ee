"""A layered warehouse of Parquet tables registered in the Spark catalog.

Spark truncates a Parquet table before overwriting it, so a failed load would leave it empty. Each
load is therefore *staged* in its own directory and then *published* by pointing the catalog at it.
Until then readers see the previous version, and output from a failed load is never visible.

Data files are never modified or deleted. ``unused_folders`` lists what a retention job may expire.
"""

import json
import re
import time
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.files import HadoopFileSystem
from starloom.sources.staging import new_staging_path

LAYERS = ("bronze", "silver", "gold")
# The audit namespace holds load logs, rejected lines and data quality reports.
NAMESPACES = (*LAYERS, "audit")

# Metadata directories: manifests of published tables and views, warehouse-level metadata, and
# commit markers for multi-table transactions.
_PUBLISHED = "_published"
_FACTS = "_facts"
_COMMITTED = "_committed"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use lower-case letters, digits and underscores"
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _next_sequence_number(numbered_names: Sequence[str]) -> str:
    return f"{int(numbered_names[-1]) + 1 if numbered_names else 1:08d}"


def _load_time_key(batch_id: str | None) -> str:
    return _validate_identifier(f"load_time_{batch_id}") if batch_id else "load_time"


@dataclass(frozen=True)
class TableFiles:
    """The schema and storage locations of one version of ``table``.

    ``partitions`` maps each value of the last ``partition_by`` column to its directory. Preceding
    partition columns only group those directories, e.g. months by year.
    """

    table: str
    schema: StructType
    folder: str
    partition_by: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    rows_written: int = 0

    def to_note(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @staticmethod
    def from_note(manifest: dict) -> "TableFiles":
        columns = manifest["partition_by"] or ()
        partition_by = (columns,) if isinstance(columns, str) else tuple(columns)
        schema = StructType.fromJson(manifest["schema"])
        return TableFiles(
            manifest["table"],
            schema,
            manifest["folder"],
            partition_by,
            manifest["partitions"],
            manifest["rows_written"],
        )


class Warehouse:
    """Manages the databases ``<name>_bronze``, ``_silver``, ``_gold`` and ``_audit``, stored under ``root``.

    Tables are named ``layer.table``. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = _validate_identifier(name)
        self._files = HadoopFileSystem(spark, str(root))
        self.parent = self._files.qualified(str(root))
        self.root = f"{self.parent}/{name}"
        self._generation = max(self._generations(), default=None)

    @staticmethod
    def scratch(spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        warehouse = Warehouse(
            spark, f"scratch_{uuid4().hex[:12]}", new_staging_path(spark, "warehouse")
        )
        warehouse.create_layers()
        return warehouse

    @staticmethod
    def open(spark: SparkSession, name: str, root: str) -> "Warehouse":
        """Open an existing warehouse and register its tables and views in this session's catalog."""
        warehouse = Warehouse(spark, name, root)
        if warehouse._generation is None:
            raise FileNotFoundError(f"There is no warehouse at {warehouse.root}")
        warehouse.create_layers()
        return warehouse

    def reopen(self) -> "Warehouse":
        """Open a fresh instance of this warehouse, as a new process would."""
        return Warehouse.open(self.spark, self.name, self.parent)

    # Layers and names

    def create_layers(self, reset: bool = False) -> None:
        """Create any missing layers. With ``reset``, drop the existing layers and their tables first.

        Previously published tables and views are re-registered if they are missing from the catalog
        (as in a new session without a metastore) or if a multi-table transaction was interrupted.
        """
        if reset:
            self.drop_layers()
        self._refuse_foreign_databases()
        generations = self._generations()
        self._generation = (
            _next_sequence_number(generations)
            if reset or not generations
            else generations[-1]
        )
        self._files.make_folder(self.folder())
        for namespace in NAMESPACES:
            location = _quote_literal(f"{self.root}/_databases/{uuid4().hex}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(namespace)} COMMENT {_quote_literal(self.root)} "
                f"LOCATION {location}"
            )
        self._restore_catalog()

    def drop_layers(self) -> None:
        """Drop the warehouse from the catalog. Its files are kept, so ``open`` can restore it."""
        self._refuse_foreign_databases()
        for namespace in NAMESPACES:
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {self.database(namespace)} CASCADE"
            )

    def database(self, namespace: str) -> str:
        if namespace not in NAMESPACES:
            raise ValueError(f"{namespace!r} is not one of {NAMESPACES}")
        return f"{self.name}_{namespace}"

    def qualify(self, table: str) -> str:
        """Return the qualified SQL name of ``layer.table``."""
        namespace, _, name = table.partition(".")
        return f"{self.database(namespace)}.{_validate_identifier(name)}"

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse's current generation. Each reset starts a new generation."""
        if self._generation is None:
            raise FileNotFoundError(
                f"There is no warehouse at {self.root}; call create_layers() first"
            )
        return "/".join([self.root, self._generation, *parts])

    # Reading

    def scan(self, table: str) -> DataFrame:
        """Read the current snapshot of a table or view. Replacing the table later does not affect the result."""
        return self.spark.table(self.qualify(table))

    def read_staged(self, files: TableFiles) -> DataFrame:
        """Read staged ``files`` without publishing them, dropping the partition columns."""
        paths = (
            list(files.partitions.values()) if files.partition_by else [files.folder]
        )
        return (
            self.spark.read.schema(files.schema)
            .parquet(*paths)
            .drop(*files.partition_by)
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def tables(self, namespace: str) -> list[str]:
        """List the tables and views in a layer as ``layer.table`` names."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.database(namespace)}").collect()
        return sorted(
            f"{namespace}.{row.tableName}" for row in rows if not row.isTemporary
        )

    def published(self, table: str) -> TableFiles | None:
        """Return the latest published files of ``table``, or ``None`` for a view or an unknown name."""
        manifest = self._latest_note(table)
        return (
            TableFiles.from_note(manifest)
            if manifest and "query" not in manifest
            else None
        )

    def load_time(self, batch_id: str | None = None) -> datetime | None:
        """Return the as-of timestamp of the cleaned tables or the given batch, if one was recorded."""
        metadata = self._latest_note(_load_time_key(batch_id), _FACTS)
        return metadata and datetime.fromisoformat(metadata["as_of"])

    def partition_files(self, table: str) -> dict[str | None, dict[str, int]]:
        """Return the path and size in bytes of each active data file, keyed by partition value as a string."""
        partitions = self.published(table).partitions.items()
        return {
            None if value == _NULL_PARTITION else value: self._files.sizes_in(path)
            for value, path in partitions
        }

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites, failed loads and resets. Do not call while a load is running."""
        published = list(
            filter(
                None, map(self.published, self._files.names_in(self.folder(_PUBLISHED)))
            )
        )
        data_dirs = {files.folder for files in published if not files.partition_by}
        data_dirs |= {path for files in published for path in files.partitions.values()}
        referenced_dirs = data_dirs | {files.folder for files in published}

        def find_unused_dirs(parent_dir: str) -> Iterator[str]:
            for path in (
                f"{parent_dir}/{name}" for name in self._files.names_in(parent_dir)
            ):
                if not any(
                    f"{referenced_dir}/".startswith(f"{path}/")
                    for referenced_dir in referenced_dirs
                ):
                    yield path
                elif path not in data_dirs:
                    yield from find_unused_dirs(path)

        table_dirs = [
            f"{layer}/{name}"
            for layer in map(self.folder, NAMESPACES)
            for name in self._files.names_in(layer)
        ]
        old_generation_dirs = [
            f"{self.root}/{generation}" for generation in self._generations()[:-1]
        ]
        return old_generation_dirs + [
            path for table_dir in table_dirs for path in find_unused_dirs(table_dir)
        ]

    # Writing

    def define_table(
        self, table: str, schema: StructType, *partition_by: str
    ) -> TableFiles:
        """Create an empty table with the given schema, replacing any existing table or view."""
        files = TableFiles(table, schema, self._load_folder(table), partition_by)
        self._files.make_folder(files.folder)
        self.publish(files)
        return files

    def ensure_table(
        self, table: str, schema: StructType, *partition_by: str
    ) -> TableFiles:
        """Return the table's published files, creating the table if it does not exist."""
        return self.published(table) or self.define_table(table, schema, *partition_by)

    def stage(self, df: DataFrame, table: str, *partition_by: str) -> TableFiles:
        """Write ``df`` for ``table`` without publishing it. Use integer or date partition columns.

        Each task writes one file per partition it has rows for. With more than a few partitions,
        apply ``rebalance_by`` first to avoid small files.
        """
        staging_path = self._load_folder(table)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            staging_path, partitionBy=list(partition_by) or None
        )
        leaf_dirs = [staging_path] if partition_by else []
        for _ in partition_by:
            leaf_dirs = [
                f"{parent}/{name}"
                for parent in leaf_dirs
                for name in self._files.names_in(parent)
            ]
        partitions = {path.rpartition("=")[2]: path for path in leaf_dirs}
        return TableFiles(
            table,
            df.schema,
            staging_path,
            partition_by,
            partitions,
            observation.get["rows"],
        )

    def stage_partitions(
        self, df: DataFrame, table: str, partition_values: Collection[object]
    ) -> TableFiles:
        """Stage an overwrite of the given partitions with ``df``, leaving other partitions unchanged.

        A listed partition with no rows in ``df`` is dropped. If none are listed, no data is read or written.
        """
        current = self.published(table)
        if current is None or not current.partition_by:
            raise ValueError(f"{table} is not a partitioned table")
        if not (target_partitions := set(map(_partition_name, partition_values))):
            return replace(current, rows_written=0)
        staged = self.stage(
            df.to(current.schema.toNullable()), table, *current.partition_by
        )
        if unexpected := staged.partitions.keys() - target_partitions:
            raise ValueError(
                f"Rows for {table} fall into partitions that were not listed: {sorted(unexpected)}"
            )
        unchanged = {
            value: path
            for value, path in current.partitions.items()
            if value not in target_partitions
        }
        return replace(
            current,
            partitions={**unchanged, **staged.partitions},
            rows_written=staged.rows_written,
        )

    def stage_split(
        self,
        df: DataFrame,
        routing_col: str,
        table_columns: Mapping[str, Sequence[str]],
        rescan: bool = False,
    ) -> list[TableFiles]:
        """Stage several tables in a single pass, routing each row to exactly one of them.

        ``routing_col`` holds each row's target table, and ``table_columns`` lists each table's columns.
        The single pass sorts each task's rows by target table. ``rescan`` avoids the sort by scanning ``df``
        once per table, which suits input that is deterministic and cheap to recompute.
        """
        if rescan:
            return [
                self.stage(
                    df.where(col(routing_col) == table).select(*table_columns[table]),
                    table,
                )
                for table in table_columns
            ]
        staging_path = self._load_folder(next(iter(table_columns)))
        observation = Observation()
        row_counts = [
            count_if(col(routing_col) == table).alias(table) for table in table_columns
        ]
        df.observe(observation, *row_counts).write.parquet(
            staging_path, partitionBy=routing_col
        )
        staged = []
        for table, columns in table_columns.items():
            partition_dir = f"{staging_path}/{routing_col}={table}"
            self._files.make_folder(partition_dir)
            schema = StructType([df.schema[column] for column in columns])
            staged.append(
                TableFiles(
                    table, schema, partition_dir, rows_written=observation.get[table]
                )
            )
        return staged

    def publish(self, files: TableFiles) -> None:
        """Publish staged files as the current version of their table."""
        previous = self.published(files.table)
        self.note_files(files)
        self._register(files, previous)

    def publish_together(self, staged: Sequence[TableFiles]) -> None:
        """Publish related tables in one all-or-nothing transaction.

        The manifests take effect only once a single commit marker is written; the catalog is updated afterwards.
        An interrupted catalog update is completed immediately if possible, or when the warehouse is next opened.
        """
        transaction_id = uuid4().hex
        previous_versions = [self.published(files.table) for files in staged]
        self._add_note(
            "switching", {"tables": [files.table for files in staged]}, _FACTS
        )
        for files in staged:
            self.note_files(files, transaction_id)
        self._files.create_text(self.folder(_COMMITTED), transaction_id, "")
        try:
            for files, previous in zip(staged, previous_versions, strict=True):
                self._register(files, previous)
        except Exception:
            with suppress(Exception):
                self._restore_catalog()
            raise
        self._add_note("switching", {"tables": []}, _FACTS)

    def note_files(self, files: TableFiles, transaction_id: str | None = None) -> None:
        """Write a table manifest. With ``transaction_id``, it takes effect only when that transaction commits."""
        self._add_note(files.table, {**files.to_note(), "publication": transaction_id})

    def full_refresh(self, df: DataFrame, table: str, *partition_by: str) -> DataFrame:
        """Overwrite the table with ``df``, which may read from that same table, and return the stored rows."""
        self.publish(self.stage(df, table, *partition_by))
        return self.scan(table).select(*df.columns)

    def replace_partitions(
        self, df: DataFrame, table: str, partition_values: Collection[object]
    ) -> None:
        """Stage and publish an overwrite of the given partitions. See ``stage_partitions``."""
        if partition_values:
            self.publish(self.stage_partitions(df, table, partition_values))

    def record_load_time(self, as_of: datetime, batch_id: str | None = None) -> None:
        self._add_note(_load_time_key(batch_id), {"as_of": as_of.isoformat()}, _FACTS)

    def append(self, df: DataFrame, table: str, *partition_by: str) -> None:
        """Append rows to a table, creating it if needed. No rows are visible until all have been written."""
        files = self.ensure_table(table, df.schema, *partition_by)
        if not files.partition_by:
            df.select(*files.schema.names).write.insertInto(self.qualify(table))
            return
        staged = self.stage(df.select(*files.schema.names), table, *files.partition_by)
        for value in staged.partitions.keys() & files.partitions.keys():
            for name in self._files.names_in(staged.partitions[value]):
                self._files.move(
                    f"{staged.partitions[value]}/{name}",
                    f"{files.partitions[value]}/{name}",
                )
        if staged.partitions.keys() - files.partitions.keys():
            self.publish(
                replace(
                    staged,
                    folder=files.folder,
                    partitions={**staged.partitions, **files.partitions},
                )
            )
        self.spark.catalog.refreshTable(self.qualify(table))

    def append_entries(
        self, entries: Sequence[Mapping[str, object]], schema: StructType, table: str
    ) -> None:
        """Append a few log entries as one small file. This runs no Spark job, so it never queues behind a load."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(list(entries), to_arrow_schema(schema)), buffer
        )
        table_dir = self.ensure_table(table, schema).folder
        self._files.create(
            table_dir, f"{uuid4().hex}.parquet", buffer.getvalue().to_pybytes()
        )
        self.spark.catalog.refreshTable(self.qualify(table))

    def publish_view(self, query: str, view: str) -> None:
        """Create ``view`` from the SQL ``query``, replacing any existing table or view."""
        name = self.qualify(view)
        if self._kind(view) == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        self._add_note(
            view, {"view": view, "query": query, "published_at": time.time()}
        )

    # Versioned JSON metadata ("notes"), used to rebuild the catalog in sessions without a metastore

    def _add_note(self, name: str, metadata: dict, category: str = _PUBLISHED) -> None:
        log_dir = self.folder(category, name)
        self._files.create_text(
            log_dir,
            _next_sequence_number(self._files.names_in(log_dir)),
            json.dumps(metadata),
        )

    def _latest_note(self, name: str, category: str = _PUBLISHED) -> dict | None:
        log_dir = self.folder(category, name)
        for version in reversed(self._files.names_in(log_dir)):
            metadata = json.loads(self._files.read_text(f"{log_dir}/{version}"))
            if not metadata.get("publication") or self._files.exists(
                self.folder(_COMMITTED, metadata["publication"])
            ):
                return metadata
        return None

    # Catalog entries

    def _restore_catalog(self) -> None:
        """Use the manifests to restore catalog entries that are missing or were part of an interrupted update."""
        pending_tables = (self._latest_note("switching", _FACTS) or {}).get(
            "tables", []
        )
        published_names = self._files.names_in(self.folder(_PUBLISHED))
        names_to_restore = [
            name
            for name in published_names
            if name in pending_tables or not self.exists(name)
        ]
        manifests = list(filter(None, map(self._latest_note, names_to_restore)))
        for manifest in manifests:
            if "query" not in manifest:
                self._register(TableFiles.from_note(manifest))
        # Restore views after tables and in publish order, since a view may depend on earlier ones.
        for manifest in sorted(
            (entry for entry in manifests if "query" in entry),
            key=itemgetter("published_at"),
        ):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualify(manifest['view'])} AS {manifest['query']}"
            )

    def _register(self, files: TableFiles, previous: TableFiles | None = None) -> None:
        """Point the catalog at ``files``, using a single DDL statement where possible."""
        name = self.qualify(files.table)
        table_type = self._kind(files.table)
        schema = files.schema.toNullable()
        same_layout = (
            table_type == "TABLE"
            and previous is not None
            and (previous.schema.toNullable(), previous.partition_by)
            == (schema, files.partition_by)
        )
        if same_layout and not files.partition_by:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_literal(files.folder)}"
            )
        elif (
            same_layout
            and previous.folder == files.folder
            and previous.partitions.items() < files.partitions.items()
        ):
            # A stream adds one partition per micro-batch, so avoid re-registering the existing ones each time.
            new_partitions = dict(
                files.partitions.items() - previous.partitions.items()
            )
            self._add_partitions(name, replace(files, partitions=new_partitions))
        else:
            # Build the table under a temporary name so that readers never see an incomplete set of partitions.
            staging_name = (
                f"{name}_{uuid4().hex[:8]}" if table_type or files.partitions else name
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(files.partition_by)})"
                if files.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING parquet {partition_clause} "
                f"LOCATION {_quote_literal(files.folder)}"
            )
            self._add_partitions(staging_name, files)
            if table_type:
                self.spark.sql(f"DROP {table_type} {name}")
            if staging_name != name:
                self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    def _add_partitions(self, name: str, files: TableFiles) -> None:
        def build_partition_clause(path: str) -> str:
            levels = (
                level.split("=")
                for level in path.split("/")[-len(files.partition_by) :]
            )
            spec = (
                f"{key} = {'NULL' if value == _NULL_PARTITION else _quote_literal(value)}"
                for key, value in levels
            )
            return f"PARTITION ({', '.join(spec)}) LOCATION {_quote_literal(path)}"

        clauses = [build_partition_clause(path) for path in files.partitions.values()]
        if clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")

    def _kind(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        return (
            "VIEW"
            if self.spark.catalog.getTable(self.qualify(table)).tableType == "VIEW"
            else "TABLE"
        )

    def _refuse_foreign_databases(self) -> None:
        """Raise if a same-named database is not owned by this warehouse, i.e. its comment is not the root path."""
        catalog = self.spark.catalog
        for database in map(self.database, NAMESPACES):
            if (
                catalog.databaseExists(database)
                and catalog.getDatabase(database).description != self.root
            ):
                raise ValueError(
                    f"The database {database} does not belong to the warehouse at {self.root}"
                )

    def _generations(self) -> list[str]:
        return [name for name in self._files.names_in(self.root) if name.isdigit()]

    def _load_folder(self, table: str) -> str:
        namespace, _, name = table.partition(".")
        return self.folder(namespace, _validate_identifier(name), uuid4().hex)
