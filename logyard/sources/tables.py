"""Read the sales tables from a folder with their declared schemas.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files). Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logyard.schemas import SALES_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored column has another type than the declared one."""


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` is stored in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_stored_types(stored: dict, declared: StructType, where: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"{where}: column {f.name} is missing")
        if stored[f.name] != f.dataType:
            found = stored[f.name].simpleString() if stored[f.name] is not None else "an unknown type"
            raise SchemaMismatch(
                f"{where}: column {f.name} is stored as {found}, "
                f"declared {f.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: StructType,
                  verify: bool = True) -> DataFrame:
    """Read Parquet at ``path`` as the declared ``schema``.

    With ``verify`` the schema that Spark finds over all files is compared with the
    declared one first, so a type change in the export fails here instead of being
    widened or nulled silently by the reader.
    """
    if verify:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except (PySparkException, Py4JJavaError) as err:
            if "MERGE" not in str(err).upper():
                raise
            raise SchemaMismatch(f"{path}: the files differ in a column's type") from err
        check_stored_types({f.name: f.dataType for f in stored.fields}, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = True) -> DataFrame:
    """Read one of the six sales tables with its declared schema."""
    return read_declared(spark, table_path(folder, name), SALES_SCHEMAS[name], verify)


# Largest row count for which a catalogue-sized table (or the buyer map) is
# broadcast to every task: narrow projections of such tables stay within tens
# of megabytes. Above it, joins fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000

# Order lines that one task groups or sorts at most, on average. Stored lines take a few
# bytes each, so partitions of Spark's usual size in bytes hold tens of millions of them,
# which need gigabytes once they are sorted or grouped.
LINES_PER_TASK = 3_000_000


class SalesTables:
    """The six tables of the yard's sales database, as lazy DataFrames.

    Tables are given as DataFrames or as functions returning one; a function
    runs on first use, so a job reads (and checks) only the tables it needs.

    ``broadcast(df, *names)`` hints a map-side (broadcast) join for a side
    derived only from the named tables, after checking each one's size once
    per instance. ``wood_types`` (a dozen materials), ``goods`` and ``prices``
    (catalogue-sized) are expected to pass; ``buyers`` grows with the data and
    is broadcast only while it passes. The lines are never broadcast, and the
    orders only if ``check_size`` names them.
    """

    NAMES = tuple(SALES_SCHEMAS)
    CHECKED = ("wood_types", "goods", "prices", "buyers")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(self.NAMES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._sources = tables
        self._frames: dict[str, DataFrame] = {}
        self._bounded: dict[str, bool] = {}
        self._checked = set(self.CHECKED)
        self._n_lines: int | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SalesTables.NAMES:
            frames = self.__dict__["_frames"]
            if name not in frames:
                src = self.__dict__["_sources"][name]
                frames[name] = src() if callable(src) else src
            return frames[name]
        raise AttributeError(name)

    def replace(self, **tables) -> "SalesTables":
        """The same tables with some replaced (for example, a subset of orders)."""
        sources = {n: self._frames.get(n, self._sources[n]) for n in self.NAMES}
        sources.update(tables)
        return SalesTables(**sources)

    def never_broadcast(self, *names: str) -> "SalesTables":
        """Treat the named tables as too large to broadcast, skipping their
        size check (for tables known to be large)."""
        for n in names:
            self._bounded[n] = False
        return self

    def check_size(self, *names: str) -> "SalesTables":
        """Broadcast the named tables too if they pass their size check (for
        tables that are usually large, but may be small here)."""
        self._checked.update(names)
        return self

    def is_small(self, name: str) -> bool:
        """Whether table ``name`` passed its broadcast size check (checked once)."""
        if name not in self._bounded:
            self._bounded[name] = name in self._checked and getattr(self, name).count() <= BROADCAST_ROW_LIMIT
        return self._bounded[name]

    def broadcast(self, df: DataFrame, *names: str) -> DataFrame:
        """``df`` hinted for a broadcast join when all named tables are small."""
        return F.broadcast(df) if all(self.is_small(n) for n in names) else df

    def spread(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Order lines partitioned by ``keys`` for the join or grouping by them that
        follows, over enough partitions for ``LINES_PER_TASK``. Lines that a single
        task could take stay as they are."""
        if self._n_lines is None:
            self._n_lines = self.order_contents.count()
        if self._n_lines <= LINES_PER_TASK:
            return lines
        usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return lines.repartition(max(usual, -(-self._n_lines // LINES_PER_TASK)), *keys)

    def lookup_join(self, lines: DataFrame, lookup: DataFrame, key: str, how: str,
                    *names: str) -> DataFrame:
        """Join order lines to a lookup derived from the named tables: broadcast
        when they pass their size checks, else with hot keys split off."""
        from logyard.operators.joins import lookup_join
        return lookup_join(lines, lookup, key, how, all(self.is_small(n) for n in names))


def load_sales_tables(spark: SparkSession, folder: str, verify: bool = True) -> SalesTables:
    """The six sales tables in ``folder``, read lazily with declared schemas."""
    def loader(name: str):
        return lambda: read_table(spark, folder, name, verify)
    return SalesTables(**{name: loader(name) for name in SALES_SCHEMAS})


# The order lines as stored.
STORED_LINES_SQL = "SELECT order_id, good_id, quantity FROM order_contents"
