"""Reading and writing named collections of (possibly nested) documents.

A collection is a directory or file readable by a Spark data source. Parquet is
the default; JSON Lines and any installed connector work by format name. Known
collections are read with their declared schema so that nothing is inferred
from a sample and the nested ratings keep their element types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.sources.schemas import DECLARED


# Text formats keep timestamps to the microsecond, as the collections store them.
TEXT_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
TEXT_FORMATS = {"json", "csv"}


def _format_options(fmt: str, options: dict[str, str] | None) -> dict[str, str]:
    base = dict(TEXT_FORMAT_OPTIONS) if fmt in TEXT_FORMATS else {}
    base.update(options or {})
    return base


def read_collection(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load one collection as a DataFrame, with an explicit schema when given."""
    reader = spark.read.format(fmt).options(**_format_options(fmt, options))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of collection `name` under a folder of collections."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a known collection from a folder of Parquet collections with its declared schema."""
    return read_collection(spark, table_path(base_dir, name), schema=DECLARED.get(name))


def register_views(spark: SparkSession, base_dir: str, names: list[str], prefix: str = "") -> dict[str, str]:
    """Register known collections as temporary views for SQL users.

    Each view gets its own name (with an optional prefix), so two different
    tables never share one view name. Returns collection name -> view name.
    """
    views = {}
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, base_dir, name).createOrReplaceTempView(view)
        views[name] = view
    return views


LINKED_MOVIES = """
SELECT movies._id, movies.title, movies.genres, movies_ref.tmdbId
FROM movies INNER JOIN movies_ref ON movies._id = movies_ref.movieId
WHERE movies_ref.tmdbId != ''
"""


def query_views(tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run one SQL query over tables under the given view names.

    The names exist only while the query is read: views of the session that had
    them are put back, so different tables never get in each other's way.
    """
    spark = next(iter(tables.values())).sparkSession
    hidden = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def write_collection(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Save a table, nesting included.

    By default the target must not exist: jobs write each run to a new
    location and never remove data they did not create in that run.
    """
    writer = df.write.format(fmt).mode(mode).options(**_format_options(fmt, options))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def upsert_by_key(stored: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace whole documents by key: stored rows whose key has an update are dropped.

    The result must be written to a new location; a file table cannot be
    overwritten while it is being read.
    """
    kept = stored.join(updates.select(*key).distinct(), on=key, how="left_anti")
    return kept.unionByName(updates)


def schema_fields(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """Every field of a schema, parents before children, as (path, type, nullable).

    Fields of array elements follow the array's name with '[].'.
    """
    out: list[tuple[str, str, bool]] = []

    def walk(prefix: str, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                path = f"{prefix}{f.name}"
                out.append((path, f.dataType.simpleString(), f.nullable))
                walk(path + ".", f.dataType)
        elif isinstance(dtype, T.ArrayType):
            walk(prefix[:-1] + "[].", dtype.elementType)

    walk("", schema)
    return out


def declared_nullability(stored: T.StructType, declared: T.StructType) -> T.StructType:
    """The stored schema with the nullability that `declared` states; files keep every field nullable."""
    known = {f.name: f for f in declared.fields}
    return T.StructType(
        [T.StructField(f.name, f.dataType, known[f.name].nullable if f.name in known else True) for f in stored.fields]
    )


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The schema as rows (ordinal, path, type, nullable), nested fields included."""
    rows = [(i + 1, p, t, n) for i, (p, t, n) in enumerate(schema_fields(schema))]
    return spark.createDataFrame(
        rows, "ordinal int, path string, type string, nullable boolean"
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One-row count of every row, whatever its nulls."""
    return df.agg(F.count(F.lit(1)).alias("n"))
