"""Validated ingestion: read collections with declared schemas, quarantine misfits, write tables.

A row is rejected only when its document key is null or a value does not fit
its declared type (checked with `try_cast`, including the fields of nested
array elements). Rejected rows keep their original content as JSON beside the
collection name and a reason. Each run writes to a new location; a rerun
over the same input writes the same tables there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.sources.collections import write_collection


def _field_types(dtype: T.DataType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in dtype.fields} if isinstance(dtype, T.StructType) else {}


def conform(src: Column, source: T.DataType, target: T.DataType) -> Column:
    """`src` converted to `target`, matching struct fields by name at every level.

    Spark casts structs by position, and schema inference may order fields
    differently from the declaration, so nested values are rebuilt field by
    field. A value that does not fit becomes null; a declared field missing
    from the source is null.
    """
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        have = _field_types(source)
        fields = [
            (
                conform(src[f.name], have[f.name], f.dataType)
                if f.name in have
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in target.fields
        ]
        return F.when(src.isNotNull(), F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(src, lambda e: conform(e, source.elementType, target.elementType))
    return src.try_cast(target)


def misfit(src: Column, source: T.DataType, target: T.DataType) -> Column:
    """True when a non-null value, or any value nested in it, does not fit `target`."""
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return src.isNotNull()
        have = _field_types(source)
        checks = [misfit(src[f.name], have[f.name], f.dataType) for f in target.fields if f.name in have]
        return src.isNotNull() & _any(checks)
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return src.isNotNull()
        return src.isNotNull() & F.coalesce(
            F.exists(src, lambda e: misfit(e, source.elementType, target.elementType)), F.lit(False)
        )
    typed = src.try_cast(target)
    bad = typed.isNull()
    if isinstance(target, T.IntegralType) and isinstance(source, (T.FractionalType, T.DecimalType)):
        bad = bad | (typed.cast(source) != src)  # a fraction would be cut off
    return src.isNotNull() & bad


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def validate(raw: DataFrame, schema: T.StructType, key: str = "_id") -> DataFrame:
    """Add `reason` (null for a valid row) and conform every declared field.

    Declared fields missing from the input read as null.
    """
    present = _field_types(raw.schema)
    reason = F.when(F.col(key).isNull() if key in present else F.lit(True), F.lit("null_key"))
    for f in schema.fields:
        if f.name in present:
            reason = reason.when(misfit(F.col(f.name), present[f.name], f.dataType), F.lit(f"bad_type:{f.name}"))
    typed = [
        (
            conform(F.col(f.name), present[f.name], f.dataType)
            if f.name in present
            else F.lit(None).cast(f.dataType)
        ).alias(f.name)
        for f in schema.fields
    ]
    document = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
    return raw.select(*typed, reason.alias("reason"), document.alias("document"))


def ingest_collections(
    spark: SparkSession,
    sources: dict[str, str],
    schemas: dict[str, T.StructType],
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest each named source, writing `out_dir/<name>` and `out_dir/quarantine`.

    Returns one row per collection: (collection, n_read, n_written, n_rejected),
    counted from the written tables.
    """
    rejects = []
    for name, path in sources.items():
        raw = spark.read.format(fmt).load(path)
        # Two scans (valid rows, then rejects) cost less than caching a whole collection.
        checked = validate(raw, schemas[name])
        good = checked.where(F.col("reason").isNull()).select(*schemas[name].fieldNames())
        write_collection(good, f"{out_dir}/{name}")
        rejects.append(
            checked.where(F.col("reason").isNotNull()).select(
                F.lit(name).alias("collection"), "reason", "document"
            )
        )
    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    write_collection(quarantine, f"{out_dir}/quarantine")
    stored_q = spark.read.parquet(f"{out_dir}/quarantine")
    parts = []
    for name, path in sources.items():
        n_read = spark.read.format(fmt).load(path).agg(F.count(F.lit(1))).scalar()
        n_rejected = stored_q.where(F.col("collection") == name).agg(F.count(F.lit(1))).scalar()
        parts.append(
            spark.read.parquet(f"{out_dir}/{name}")
            .agg(F.count(F.lit(1)).alias("n_written"))
            .select(
                F.lit(name).alias("collection"),
                n_read.alias("n_read"),
                "n_written",
                n_rejected.alias("n_rejected"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Parquet collections already carry their declared types, so only a null key is rejected.
INGEST_COLLECTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS collection, count(*) AS n_read, count(_id) AS n_written, "
    f"count(*) - count(_id) AS n_rejected FROM {name}"
    for name in ("users", "movies", "movies_id")
)
