"""Layered tables in the session catalog: ``bronze``, ``silver`` and ``gold`` namespaces, each
rooted at a folder below the lake's root, holding Parquet tables (or those of another file format).

Tables are always declared with ``CREATE ... IF NOT EXISTS ... LOCATION`` before they are written,
so a new session that finds files but no catalog entry re-attaches them instead of replacing them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from eventstrata.session import checkpointed


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    """A partition value in SQL."""
    if value is None:
        return "null"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent fields (also nested) become null."""
    return df.select(*[_conform_col(df.schema, f.name, f.dataType).alias(f.name) for f in schema])


def _conform_col(source: StructType, name: str, target: DataType, prefix: str = ""):
    path = f"{prefix}{_quote(name)}"
    present = {f.name: f.dataType for f in source.fields}
    if name not in present:
        return F.lit(None).cast(target)
    have = present[name]
    if isinstance(target, StructType) and isinstance(have, StructType):
        fields = [
            _conform_col(have, f.name, f.dataType, f"{path}.").alias(f.name) for f in target.fields
        ]
        return F.when(F.col(path).isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    return F.col(path).cast(target)


def new_fields(incoming: StructType, table: StructType, prefix: str = "") -> list[str]:
    """Dotted names of fields in ``incoming`` that ``table`` lacks, at any depth."""
    have = {f.name: f.dataType for f in table.fields}
    out: list[str] = []
    for f in incoming.fields:
        dotted = f"{prefix}{f.name}"
        if f.name not in have:
            out.append(dotted)
        elif isinstance(f.dataType, StructType) and isinstance(have[f.name], StructType):
            out.extend(new_fields(f.dataType, have[f.name], dotted + "."))
        elif isinstance(f.dataType, ArrayType) and isinstance(have[f.name], ArrayType):
            inner = [StructType([StructField("element", t.elementType)]) for t in (f.dataType, have[f.name])]
            out.extend(name.replace("element", dotted, 1) for name in new_fields(*inner))
    return out


def ddl_type(data_type: DataType) -> str:
    """A type as DDL text with every nested field name quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{_quote(f.name)}: {ddl_type(f.dataType)}' for f in data_type.fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{ddl_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{ddl_type(data_type.keyType)}, {ddl_type(data_type.valueType)}>"
    return data_type.simpleString()


def with_fields(schema: StructType, declared: StructType) -> StructType:
    """``schema`` with the declared fields that it lacks, at any depth of structs."""
    wanted = {f.name: f for f in declared.fields}
    fields = [
        StructField(f.name, with_fields(f.dataType, wanted[f.name].dataType))
        if f.name in wanted and isinstance(f.dataType, StructType) and isinstance(wanted[f.name].dataType, StructType)
        else f
        for f in schema.fields
    ]
    return StructType([*fields, *(f for name, f in wanted.items() if name not in schema.fieldNames())])


class SchemaMismatch(ValueError):
    """Incoming rows carry fields the target table does not declare."""


class Lake:
    """Namespaces and tables of one lake, rooted at ``root``.

    ``prefix`` is prepended to every namespace name so that several lakes can share one session
    catalog. ``table_format`` is the file format of all tables, such as ``parquet`` or ``orc``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", table_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.table_format = table_format

    def within(self, session: SparkSession) -> Lake:
        """The same lake for rows of another session, such as the one a stream gives each batch."""
        return Lake(session, self.root, self.prefix, self.table_format)

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{_quote(self.namespace(layer))}.{_quote(table)}"

    def location(self, layer: str, table: str | None = None) -> str:
        base = os.path.join(self.root, layer)
        return os.path.join(base, table) if table else base

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace at its folder if absent."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote(self.namespace(layer))} "
            f"LOCATION '{self.location(layer)}'"
        )

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def create_table(
        self, layer: str, table: str, schema: StructType, partition_by: str | list[str] | None = None
    ) -> None:
        """Declare a table at its folder if absent; an existing definition is kept.

        ``partition_by`` names one or more columns of ``schema`` whose values become folders, so jobs
        can replace single partitions instead of the whole table.
        """
        if self.exists(layer, table):
            return
        self.create_layer(layer)
        keys = [partition_by] if isinstance(partition_by, str) else partition_by or []
        fields = [f for f in schema.fields if f.name not in keys] + [schema[key] for key in keys]
        ddl = ", ".join(f"{_quote(f.name)} {ddl_type(f.dataType)}" for f in fields)
        partitioned = f" PARTITIONED BY ({', '.join(map(_quote, keys))})" if keys else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl}) USING {self.table_format}"
            f"{partitioned} LOCATION '{self.location(layer, table)}'"
        )
        if partition_by and self._has_files(layer, table):
            self._recover_partitions(layer, table)

    def _has_files(self, layer: str, table: str) -> bool:
        """Whether the table's folder already holds files."""
        try:
            self.spark.read.format(self.table_format).load(self.location(layer, table)).schema
        except AnalysisException:
            return False
        return True

    def _recover_partitions(self, layer: str, table: str) -> None:
        """Register the partition folders already present at a newly registered table's location.

        The session catalog tracks a partitioned table's partitions itself; without this, a new
        session would see an existing table as empty, and a merge would overwrite the days it
        could not see.
        """
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} RECOVER PARTITIONS")

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current contents, also when an earlier session made it, or a stream, whose batches run
        in sessions of their own, has written to it since."""
        if self.attach(layer, table):
            self.spark.catalog.refreshTable(self.name(layer, table))
        return self.spark.table(self.name(layer, table))

    def attach(self, layer: str, table: str) -> bool:
        """Register a table whose files exist at its folder (say, written by an earlier session:
        the session catalog keeps no memory of it). Schema and partitions are read from the files.
        Returns whether the table is now registered."""
        if self.exists(layer, table):
            return True
        if not self._has_files(layer, table):
            return False
        self.create_layer(layer)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} USING {self.table_format} "
            f"LOCATION '{self.location(layer, table)}'"
        )
        if self.partition_columns(layer, table):
            self._recover_partitions(layer, table)
        return True

    def forget(self, layer: str, table: str) -> None:
        """Take a table out of the catalog, say to declare it anew; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    def partition_columns(self, layer: str, table: str) -> list[str]:
        return [
            c.name
            for c in self.spark.catalog.listColumns(f"{self.namespace(layer)}.{table}")
            if c.isPartition
        ]

    def _balanced(self, rows: DataFrame, layer: str, table: str) -> DataFrame:
        """Rows ready to write: the ``rebalance`` hint lets adaptive execution size the write
        tasks, merging small ones and splitting a skewed (hot) partition value over several, so a
        quiet day becomes one file and a huge day several, instead of one file per task and day."""
        return rows.hint("rebalance", *self.partition_columns(layer, table))

    def schema(self, layer: str, table: str) -> StructType:
        return self.read(layer, table).schema

    def create_or_append(
        self, rows: DataFrame, layer: str, table: str, partition_by: str | list[str] | None = None
    ) -> DataFrame:
        """Create the table from the rows' schema on first use, else append.

        Rows with a field the table lacks fail with the field names; fields the rows lack load as
        null. Returns the rows as written.
        """
        if not self.attach(layer, table):
            self.create_table(layer, table, rows.schema, partition_by)
        target = self.schema(layer, table)
        extra = new_fields(rows.schema, target)
        if extra:
            raise SchemaMismatch(f"fields not in {layer}.{table}: {', '.join(sorted(extra))}")
        written = conform(rows, target)
        self._balanced(written, layer, table).write.insertInto(self.name(layer, table))
        return written

    def fan_out(self, rows: DataFrame, layer: str, column: str) -> list[str]:
        """Append rows to the tables that ``column`` names, in one pass; returns these names.

        The column leaves the rows. Each table lies in a folder of its own below the layer and is declared
        when it first gets rows; all of them share the rows' other columns. Names may hold letters, digits and
        underscores.
        """
        self.create_layer(layer)
        written = Observation()
        counted = rows.observe(written, F.to_json(F.collect_set(column)).alias("tables"))
        writer = counted.hint("rebalance", column).write.mode("append").partitionBy(column)
        writer.format(self.table_format).save(self.location(layer))
        tables = sorted(json.loads(written.get.get("tables") or "[]"))
        for table in tables:
            self.attach_fanned_out(layer, column, table, rows.drop(column).schema)
        return tables

    def attach_fanned_out(self, layer: str, column: str, table: str, schema: StructType) -> None:
        """Declare a table that :meth:`fan_out` wrote, unless this session knows it."""
        self.create_layer(layer)
        ddl = ", ".join(f"{_quote(f.name)} {ddl_type(f.dataType)}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl}) USING {self.table_format} "
            f"LOCATION '{os.path.join(self.location(layer), f'{column}={table}')}'"
        )

    def add_columns(self, layer: str, table: str, fields: list[StructField]) -> None:
        """Add the columns that the table lacks; stored rows have nulls there, and their files stay as they are."""
        known = self.read(layer, table).columns
        lacking = [f"{_quote(f.name)} {ddl_type(f.dataType)}" for f in fields if f.name not in known]
        if lacking:
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({', '.join(lacking)})")

    def insert(self, rows: DataFrame, layer: str, table: str) -> None:
        """Append rows, matching columns by position."""
        self._balanced(rows, layer, table).write.insertInto(self.name(layer, table))

    def overwrite(
        self,
        rows: DataFrame,
        layer: str,
        table: str,
        schema: StructType,
        partition_by: str | list[str] | None = None,
        reads_target: bool = True,
    ) -> None:
        """Replace the whole table with rows conformed to its declared schema.

        When the rows are computed from the table itself (``reads_target``), they are checkpointed
        to the shared checkpoint folder first, so the overwrite never deletes files it is still
        reading; rows built from another layer are written directly, in one pass. Plain Parquet
        has no atomic replace: a failed overwrite leaves the table to be rebuilt from the layer
        below.
        """
        self.create_table(layer, table, schema, partition_by)
        staged = conform(rows, self.schema(layer, table))
        if reads_target:
            staged = checkpointed(staged)
        with _overwrite_mode(self.spark, "static"):
            self._balanced(staged, layer, table).write.insertInto(self.name(layer, table), overwrite=True)

    def replace_partitions(self, rows: DataFrame, layer: str, table: str, reads_target: bool = True) -> None:
        """Replace exactly the partitions that ``rows`` has values for; all others stay as they are.

        Rows computed from the table itself are checkpointed first, as in :meth:`overwrite`.
        """
        if not self.partition_columns(layer, table):
            raise ValueError(f"{layer}.{table} has no partitions; replacing some would replace all rows")
        staged = conform(rows, self.schema(layer, table))
        if reads_target:
            staged = checkpointed(staged)
        with _overwrite_mode(self.spark, "dynamic"):
            self._balanced(staged, layer, table).write.insertInto(self.name(layer, table), overwrite=True)

    def delete_rows(self, layer: str, table: str, condition: Column) -> int:
        """Delete the rows that meet the condition; returns their number.

        Only partitions that hold such rows are written anew, so all other files stay as they are, and without
        such rows nothing is written. The rows that stay are checkpointed before the first partition is replaced.
        A deletion that was stopped is finished by running it again.
        """
        rows = self.read(layer, table)
        keys = self.partition_columns(layer, table)
        if not keys:
            raise ValueError(f"{layer}.{table} has no partitions; deleting some rows would rewrite all files")
        doomed = F.coalesce(condition, F.lit(False))
        touched = checkpointed(rows.where(doomed).groupBy(*keys).agg(F.count("*").alias("_doomed")))
        n_deleted = touched.agg(F.sum("_doomed")).first()[0] or 0
        if n_deleted == 0:
            return 0
        same = lambda other: [rows[k].eqNullSafe(other[k]) for k in keys]
        staying = checkpointed(rows.where(~doomed).join(F.broadcast(touched), same(touched), "left_semi"))
        left = staying.select(*keys).distinct()
        emptied = touched.join(left, [touched[k].eqNullSafe(left[k]) for k in keys], "left_anti").select(*keys).collect()
        self.replace_partitions(staying, layer, table, reads_target=False)
        nothing = ", ".join(f"CAST(NULL AS {ddl_type(f.dataType)})" for f in rows.schema.fields if f.name not in keys)
        with _overwrite_mode(self.spark, "static"):
            for partition in emptied:
                spec = ", ".join(f"{_quote(k)} = {_literal(partition[k])}" for k in keys)
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(layer, table)} PARTITION ({spec}) SELECT {nothing} WHERE false")
        return n_deleted

    def replace_partition(self, rows: DataFrame, layer: str, table: str, column: str, value) -> None:
        """Replace one partition, named by value, with ``rows`` (which may be empty).

        In a table with further partition columns, everything below this partition is replaced.
        """
        data_cols = [f for f in self.schema(layer, table).fields if f.name != column]
        staged = checkpointed(conform(rows, StructType(data_cols)))
        view = f"_replace_{uuid.uuid4().hex}"
        staged.createOrReplaceTempView(view)
        try:
            cols = ", ".join(_quote(f.name) for f in data_cols)
            inner = "".join(f", {_quote(c)}" for c in self.partition_columns(layer, table) if c != column)
            with _overwrite_mode(self.spark, "static"):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name(layer, table)} "
                    f"PARTITION ({_quote(column)} = {_literal(value)}{inner}) SELECT {cols} FROM {view}"
                )
        finally:
            self.spark.catalog.dropTempView(view)


class _overwrite_mode:
    """Set ``spark.sql.sources.partitionOverwriteMode`` for one insert, then restore it."""

    KEY = "spark.sql.sources.partitionOverwriteMode"

    def __init__(self, spark: SparkSession, mode: str):
        self.spark, self.mode, self.previous = spark, mode, None

    def __enter__(self):
        self.previous = self.spark.conf.get(self.KEY)
        self.spark.conf.set(self.KEY, self.mode)

    def __exit__(self, *exc):
        self.spark.conf.set(self.KEY, self.previous)
