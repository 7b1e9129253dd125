"""Reading the source tables.

Sources are addressed by name. A `Sources` object resolves a name to a
DataFrame, either from a folder of Parquet files (``<folder>/<name>.parquet``)
or from tables already registered in the Spark catalog. Reads are lazy, so
column pruning and filters reach the Parquet scan.

Of the nine source tables only the declared columns are read, and a stored
table that lacks one or has it in another type raises on its first use, before
a load has written anything. `validate_source_schemas` reports on all tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.schema import READ_COLUMNS, SOURCE_COLUMNS


class Sources:
    """Name-to-DataFrame resolver for the nine source tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        declared: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.declared = declared
        self._frames = {k.lower(): v for k, v in (frames or {}).items()}
        self._given = set(self._frames)

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        key = name.lower()
        if key in self._frames:
            return self._frames[key]
        if self.folder is not None:
            df = self.spark.read.parquet(f"{self.folder}/{key}.parquet")
            if self.declared and key in READ_COLUMNS:
                require_columns(key, df.schema)
                df = select_columns(df, [c for c, _ in READ_COLUMNS[key]])
        else:
            df = self.spark.table(key)
        self._frames[key] = df
        return df

    def stored_schema(self, name: str) -> T.StructType:
        """The schema as stored (file footer or catalog), not the declared one."""
        key = name.lower()
        if key in self._given:
            return self._frames[key].schema
        if self.folder is not None:
            return self.spark.read.parquet(f"{self.folder}/{key}.parquet").schema
        return self.spark.table(key).schema

    def with_table(self, name: str, df: DataFrame) -> Sources:
        """A copy in which `name` resolves to `df` (for example a stream)."""
        given = {k: self._frames[k] for k in self._given}
        given[name.lower()] = df
        return Sources(self.spark, self.folder, given, self.declared)


def declared_schema(table: str) -> str:
    """DDL of the columns read from a source table."""
    return ", ".join(f"{c} {t}" for c, t in READ_COLUMNS[table])


def compare_columns(
    schema: T.StructType, expected: Iterable[tuple[str, str]]
) -> list[tuple[str, bool, str | None, bool]]:
    """(column, present, stored type, matches) of each expected column; names
    are compared ignoring case."""
    stored = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    return [(c, c in stored, stored.get(c), stored.get(c) == wanted) for c, wanted in expected]


def _raise_mismatches(found: Iterable[tuple[str, str, bool, str | None, bool]]) -> None:
    bad = [f"{t}.{c} ({stored or 'missing'})" for t, c, _, stored, ok in found if not ok]
    if bad:
        raise ValueError("source schema mismatch: " + ", ".join(bad))


def require_columns(table: str, schema: T.StructType) -> None:
    """Raise when a source table's stored schema lacks a column that is read,
    or has it in another type."""
    _raise_mismatches((table, *row) for row in compare_columns(schema, READ_COLUMNS[table]))


def as_sources(spark: SparkSession, sources: Sources | str) -> Sources:
    return sources if isinstance(sources, Sources) else Sources(spark, sources)


def validate_source_schemas(sources: Sources, enforce: bool = False) -> DataFrame:
    """One row per expected (table, column): present, actual type, matches.

    Column names are compared ignoring case and extra columns are allowed.
    With `enforce`, a missing or mistyped column raises before anything is
    loaded. Only the table schemas are read, never their rows.
    """
    rows = []
    for table, expected in SOURCE_COLUMNS.items():
        rows += [(table, *row) for row in compare_columns(sources.stored_schema(table), expected)]
    report = sources.spark.createDataFrame(
        rows,
        "table_name string, column_name string, present boolean, "
        "actual_type string, matches boolean",
    )
    if enforce:
        _raise_mismatches(rows)
    return report


def select_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Select columns by name ignoring case, keeping the given spelling."""
    lookup = {c.lower(): c for c in df.columns}
    return df.select([F.col(lookup[c.lower()]).alias(c) for c in columns])
