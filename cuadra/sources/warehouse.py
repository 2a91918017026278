"""Parquet tables under one root directory, with atomic, idempotent writes so jobs can be safely rerun.

    <root>/<table>/_definition/          schema, constraints and the name of the current data directory
    <root>/<table>/data-<id>/<load_id>/  the Parquet files of one load

Spark writes each load to a staging directory, which is committed with a single rename. A load whose ID
already exists is skipped, making retries idempotent, and `claim_load` rejects an ID that is reused with
different input. Replacing or dropping a table only updates its metadata, so a table can be overwritten
from a read of itself and files are never deleted. Each table must have only one writer at a time.
"""

import hashlib
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.checks import find_violations
from cuadra.operators.lineage import observe_metric
from cuadra.schema.fields import coerce_columns_strict
from cuadra.schema.rules import ForeignKey, Unique
from cuadra.schema.tables import SchemaError, TableSpec
from cuadra.sources.catalog import (
    drop_view,
    register_path_view,
    quote_identifier,
    quote_literal,
)
from cuadra.sources.folders import (
    FileSystem,
    VersionedDocument,
    make_scratch_path,
    generate_unique_name,
)

log = logging.getLogger(__name__)

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _TableMetadata:
    """Persisted table metadata. `merged_loads` lists committed loads that have no directory of their own."""

    spec: TableSpec
    folder: str = field(default_factory=lambda: generate_unique_name("data"))
    partition_folders: dict[str, str] = field(default_factory=dict)
    merged_loads: list[str] = field(default_factory=list)


class Warehouse:
    """Table storage for one domain. Loads are atomic; use `operators.loading` to quarantine invalid rows."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at `root`, or a new, empty one in the session's shared directory."""
        root = root or make_scratch_path(spark, "warehouse")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._database = f"cuadra_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def staging_path(self) -> str:
        """Return a unique path for staging a write before it is committed."""
        return self.path("_staging", generate_unique_name("write"))

    def record(self, owner: str, doc_name: str) -> VersionedDocument:
        """Return a small metadata document for a table, sequence or model."""
        return VersionedDocument(
            self.files,
            self.path(_validate_name(owner), f"_{doc_name}"),
            self.path("_staging"),
        )

    def database(self) -> str:
        """Return the name of this warehouse's Spark catalog database, creating it on first use."""
        location = quote_literal(self.path("_database"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
        )
        return self._database

    def register(self, table: str) -> str:
        """Register a table as a catalog view and return its qualified name. Later writes keep the view in sync."""
        metadata = self._definition(table)
        if metadata.spec.partition_by:
            raise SchemaError(
                f"table {table} is partitioned, so no single folder holds it"
            )
        return register_path_view(
            self.spark,
            self.database(),
            table,
            self._location(metadata),
            metadata.spec.schema,
        )

    def tables(self) -> list[str]:
        """List the names of all tables."""
        return [
            name
            for name in self.files.names(self.root)
            if _NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def exists(self, table: str) -> bool:
        """Return whether the table has been created and not dropped."""
        return self._find(table) is not None

    def spec(self, table: str) -> TableSpec:
        """Return the table's stored spec."""
        return self._definition(table).spec

    def location(self, table: str) -> str:
        """Return the table's current data directory."""
        return self._location(self._definition(table))

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether the table exists and the load has been committed to it."""
        metadata = self._find(table)
        return metadata is not None and self._has_load(metadata, load_id)

    def claim_load(
        self,
        table: str,
        load_id: str,
        input_df: DataFrame,
        fingerprint: dict | None = None,
    ) -> int:
        """Record the fingerprint of a load's input and return its row count.

        Raises `SchemaError` if the ID was claimed for different input, as the load would be silently skipped.
        The input is scanned unless a precomputed `fingerprint` is given.
        """
        return self._claim(
            table, load_id, fingerprint or _compute_fingerprint(input_df)
        )["rows"]

    def number_load(
        self, table: str, input_df: DataFrame, load_number: int | None = None
    ) -> int:
        """Claim and return a load number: the given one, else the one already assigned to this input, else the next."""
        fingerprint = _compute_fingerprint(input_df)
        claims = self.record(table, "claims").read() or {}
        claims_by_number = {
            int(load_id): claim
            for load_id, claim in claims.items()
            if load_id.isdigit()
        }
        if load_number is None:
            load_number = next(
                (n for n, claim in claims_by_number.items() if claim == fingerprint),
                max(claims_by_number, default=0) + 1,
            )
        self._claim(table, str(load_number), fingerprint)
        return load_number

    def read(
        self,
        table: str,
        load_id: str | None = None,
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current table, optionally restricted to one appended load or to specific partitions.

        Rows written before a column was added have null in that column.
        """
        metadata = self._definition(table)
        if metadata.spec.partition_by:
            partition_folders = metadata.partition_folders
            selection = (
                partition_folders if partitions is None else map(str, partitions)
            )
            folders = [
                partition_folders[value]
                for value in selection
                if value in partition_folders
            ]
        elif partitions is not None:
            selection = f"{load_id or '*'}/{_PARTITION_COLUMN}={{{','.join(map(str, partitions))}}}"
            folders = (
                [selection]
                if self.files.last_name(f"{self._location(metadata)}/{selection}")
                else []
            )
        else:
            folders = [load_id or ""]
        paths = [f"{self._location(metadata)}/{folder}" for folder in folders]
        reader = self.spark.read.schema(metadata.spec.schema).option(
            "recursiveFileLookup", "true"
        )
        df = (
            reader.parquet(*paths)
            if paths
            else _align_to_schema(self.spark.range(0).select(), metadata.spec)
        )
        # An explicit limit(0) lets the optimizer eliminate joins against an empty table.
        return (
            df if paths and self.files.last_name(f"{paths[0]}/[^_.]*") else df.limit(0)
        )

    def create(self, spec: TableSpec, rows: DataFrame | None = None) -> None:
        """Create a table if it does not exist, optionally with initial rows."""
        if not self.exists(spec.name):
            self._store(_TableMetadata(spec), rows)

    def alter(self, spec: TableSpec) -> None:
        """Update a table's spec without rewriting its data."""
        self._define(replace(self._definition(spec.name), spec=spec))

    def drop(self, *tables: str) -> None:
        """Drop the tables if they exist, along with foreign keys that reference them. Child rows are kept."""
        self.drop_references_to(*tables)
        for table in filter(self.exists, tables):
            drop_view(self.spark, self._catalog_name(table))
            for doc_name in ("sequence", "claims", "definition"):
                self.record(table, doc_name).write(None)
            log.info("dropped %s", self.path(table))

    def drop_references_to(self, *tables: str) -> None:
        """Drop foreign keys in other tables that reference the given tables."""
        for spec in (
            self.spec(child) for child in self.tables() if child not in tables
        ):
            if foreign_key_names := [
                rule.name for rule in spec.rules_of(ForeignKey) if rule.parent in tables
            ]:
                self.alter(spec.without_rules(*foreign_key_names))

    def append(
        self,
        table: str,
        rows: DataFrame,
        load_id: str | None = None,
        validated: bool = False,
        claim: bool = False,
    ) -> None:
        """Append rows by column name, filling missing columns with null. Skip the load if already committed.

        Values are coerced to the column types, and any coercion failure fails the whole load. So does a
        constraint violation, unless the caller marks the rows as already `validated`.

        With `claim`, the load ID is claimed before the commit, using a fingerprint collected during the write.
        """
        metadata = self._definition(table)
        load_id = load_id or generate_unique_name("load")
        if metadata.spec.partition_by:
            raise SchemaError(
                f"table {table} is partitioned: replace its partitions instead of appending"
            )
        is_new = not self._has_load(metadata, load_id)
        # Tables with `filed_by` are shuffled before the write, and a task retry upstream of a shuffle would double-count.
        should_observe = claim and is_new and not metadata.spec.filed_by
        if should_observe:
            rows, get_fingerprint = observe_metric(rows, _count_and_checksum(rows))
        elif claim:
            self.claim_load(table, load_id, rows)
        if is_new:
            staging_dir = self.staging_path()
            _write_table_files(rows, metadata.spec, staging_dir)
            if should_observe:
                self.claim_load(table, load_id, rows, get_fingerprint().asDict())
            if not validated:
                self._refuse_broken_rules(
                    metadata.spec, staging_dir, adds_to_table=True
                )
            self.files.publish(staging_dir, f"{self._location(metadata)}/{load_id}")
            self._update_catalog(table)
            log.info("appended load %s to %s", load_id, self.path(table))

    def replace(self, table: str | TableSpec, rows: DataFrame) -> None:
        """Create or replace a table, overwriting both its data and its schema.

        If `table` is a name, the schema is taken from `rows`.
        """
        self._store(
            _TableMetadata(
                TableSpec.like(table, rows) if isinstance(table, str) else table
            ),
            rows,
        )

    def refresh(self, table: str, rows: DataFrame) -> None:
        """Truncate and reload a table by column name, enforcing types and constraints as in `append`."""
        self._store(_TableMetadata(self.spec(table)), rows, validated=False)

    def rewrite(
        self, spec: TableSpec, rows: DataFrame, load_id: str | None = None
    ) -> None:
        """Overwrite a table with a modified or compacted version of itself.

        Previously committed load IDs are preserved, and `load_id` is added to them.
        """
        previous = self._definition(spec.name)
        committed_loads = previous.merged_loads + (
            []
            if previous.spec.partition_by
            else self.files.names(self._location(previous))
        )
        self._store(
            _TableMetadata(
                spec, merged_loads=committed_loads + ([load_id] if load_id else [])
            ),
            rows,
        )

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Iterable[int],
        load_id: str | None = None,
    ) -> None:
        """Atomically overwrite the given partitions. Skip the load if already committed.

        A listed partition with no input rows is emptied. Unlisted partitions keep their files.
        """
        metadata = self._definition(table)
        if load_id in metadata.merged_loads:
            return
        target_partitions = set(map(str, partitions))
        new_folders = self._write_partitions(metadata, rows)
        if unexpected_partitions := sorted(new_folders.keys() - target_partitions):
            raise SchemaError(
                f"rows for table {table} fall in unlisted partitions {', '.join(unexpected_partitions)}"
            )
        unchanged_folders = {
            value: folder
            for value, folder in metadata.partition_folders.items()
            if value not in target_partitions
        }
        committed_loads = metadata.merged_loads + ([load_id] if load_id else [])
        self._define(
            replace(
                metadata,
                partition_folders=unchanged_folders | new_folders,
                merged_loads=committed_loads,
            )
        )
        log.info(
            "replaced partitions %s of %s",
            ", ".join(sorted(target_partitions)),
            self.path(table),
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List data directories the table no longer references, for cleanup by an external retention process."""
        metadata = self._find(table)
        current_folder = metadata and metadata.folder
        stale_paths = [
            self.path(table, name)
            for name in self.files.names(self.path(table))
            if name != current_folder
        ]
        if metadata and metadata.spec.partition_by:
            location = self._location(metadata)
            active_folders = metadata.partition_folders.values()
            for load_id in self.files.names(location):
                load_folders = (
                    f"{load_id}/{name}"
                    for name in self.files.names(f"{location}/{load_id}")
                )
                stale_paths += [
                    f"{location}/{folder}"
                    for folder in load_folders
                    if folder not in active_folders
                ]
        return stale_paths

    def _claim(self, table: str, load_id: str, fingerprint: dict) -> dict:
        claims_doc = self.record(table, "claims")
        claims = claims_doc.read() or {}
        if load_id not in claims:
            claims_doc.write(claims | {_validate_name(load_id): fingerprint})
        elif claims[load_id] != fingerprint:
            raise SchemaError(
                f"load {load_id} of table {table} was made from other input: give this one a new name"
            )
        return fingerprint

    def _store(
        self, metadata: _TableMetadata, rows: DataFrame | None, validated: bool = True
    ) -> None:
        """Write a new data directory, then commit it by updating the table's metadata."""
        self.files.make_folder(self._location(metadata))
        if rows is not None and metadata.spec.partition_by:
            metadata = replace(
                metadata, partition_folders=self._write_partitions(metadata, rows)
            )
        elif rows is not None:
            _write_table_files(
                rows,
                metadata.spec,
                f"{self._location(metadata)}/{generate_unique_name('load')}",
            )
        if not validated:
            self._refuse_broken_rules(
                metadata.spec, self._location(metadata), adds_to_table=False
            )
        self._define(metadata)
        log.info(
            "%s %s",
            "created" if rows is None else "stored",
            self.path(metadata.spec.name),
        )

    def _write_partitions(
        self, metadata: _TableMetadata, rows: DataFrame
    ) -> dict[str, str]:
        load_id = generate_unique_name("load")
        path = f"{self._location(metadata)}/{load_id}"
        _write_table_files(rows, metadata.spec, path)
        return {
            name.partition("=")[2]: f"{load_id}/{name}"
            for name in self.files.names(path)
        }

    def _refuse_broken_rules(
        self, spec: TableSpec, path: str, adds_to_table: bool
    ) -> None:
        for rule in spec.rules:
            new_df = (
                self.spark.read.schema(spec.schema)
                .option("recursiveFileLookup", "true")
                .parquet(path)
            )
            full_df = new_df.union(self.read(spec.name)) if adds_to_table else new_df
            if isinstance(rule, ForeignKey):
                violations = find_violations(
                    new_df,
                    rule,
                    full_df if rule.parent == spec.name else self.read(rule.parent),
                )
            else:
                violations = find_violations(
                    full_df if isinstance(rule, Unique) else new_df, rule
                )
            if not violations.isEmpty():
                raise SchemaError(f"rows for table {spec.name} break rule {rule.name}")

    def _catalog_name(self, table: str) -> str:
        return f"{self._database}.{quote_identifier(table)}"

    def _update_catalog(self, table: str) -> None:
        if self.spark.catalog.tableExists(self._catalog_name(table)):
            self.register(table)

    def _has_load(self, metadata: _TableMetadata, load_id: str) -> bool:
        return load_id in metadata.merged_loads or self.files.exists(
            f"{self._location(metadata)}/{_validate_name(load_id)}"
        )

    def _location(self, metadata: _TableMetadata) -> str:
        return self.path(_validate_name(metadata.spec.name), metadata.folder)

    def _find(self, table: str) -> _TableMetadata | None:
        raw_metadata = self.record(table, "definition").read()
        return raw_metadata and _TableMetadata(
            **raw_metadata | {"spec": TableSpec.from_dict(raw_metadata["spec"])}
        )

    def _definition(self, table: str) -> _TableMetadata:
        if (metadata := self._find(table)) is None:
            raise SchemaError(f"there is no table {table} in {self.root}")
        return metadata

    def _define(self, metadata: _TableMetadata) -> None:
        self.record(metadata.spec.name, "definition").write(
            vars(metadata) | {"spec": metadata.spec.to_dict()}
        )
        self._update_catalog(metadata.spec.name)


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise SchemaError(
            f"{name!r} can't name a table or a load: use letters, digits, '_', '.' and '-'"
        )
    return name


def _compute_fingerprint(rows: DataFrame) -> dict:
    return rows.agg(_count_and_checksum(rows)).first()[0].asDict()


def _count_and_checksum(rows: DataFrame) -> Column:
    """Build an aggregate expression for the row count and an order-independent checksum."""
    checksum = F.sum(
        F.xxhash64("*", *map(F.isnull, rows.columns)).cast("decimal(20,0)")
    ).cast("string")
    return F.struct(F.count("*").alias("rows"), checksum.alias("checksum"))


def _write_table_files(rows: DataFrame, spec: TableSpec, path: str) -> None:
    rows = _align_to_schema(rows, spec)
    if partition_expr := spec.partition_by or spec.filed_by:
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, F.expr(partition_expr)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
    else:
        rows.write.parquet(path)


def _align_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Reorder and cast columns to match the table schema."""
    spec.require_columns(*rows.columns)
    return rows.select(coerce_columns_strict(rows, spec.fields))
