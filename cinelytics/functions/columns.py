"""Scalar column expressions shared by the operators.

All are built from `pyspark.sql.functions`, so they run inside whole-stage
code generation on the JVM; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelytics.sources.schemas import DESCRIPTION


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_genres(genres: str | Column) -> Column:
    """Split a pipe-joined genre list on every '|', keeping empty pieces.

    A null list gives null; '' gives one empty piece; 'A||B' gives three.
    """
    return F.split(col(genres), r"\|", -1)


def is_blank(s: str | Column) -> Column:
    """True for a non-null string that is empty or only Unicode white space."""
    c = col(s)
    return c.isNotNull() & F.regexp_like(c, F.lit(r"(?U)^\s*$"))


def valid_rating(rating: str | Column) -> Column:
    """A logged rating is valid when it is a half-star value from 0.5 to 5.0."""
    r = col(rating)
    return F.coalesce(r.between(0.5, 5.0) & (F.floor(r * 2) == r * 2), F.lit(False))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def hash_bucket(seed: str, *keys: str | Column, buckets: int = 100) -> Column:
    """Deterministic bucket of a row: md5 of 'seed:key1:key2...' in lower-case hex,
    its first eight hex digits read as an unsigned number, modulo `buckets`.

    The bucket depends only on the key values, never on partitioning or order.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *[col(k).cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length numeric arrays, as a double."""
    return F.aggregate(
        F.zip_with(col(a), col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two equal-length numeric arrays."""
    return F.aggregate(
        F.zip_with(col(a), col(b), lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def parse_body(body: str | Column) -> Column:
    """A response body as a map from key to variant; null unless the whole text is one JSON object.

    Inside brackets the text must be exactly one element and under a key exactly
    one value, so neither trailing text nor a second value passes.
    """
    listed = F.from_json(F.concat(F.lit("["), col(body), F.lit("]")), "array<map<string,variant>>")
    keyed = F.from_json(F.concat(F.lit('{"v":'), col(body), F.lit("}")), "v map<string,variant>")["v"]
    return F.when((F.size(listed) == 1) & listed[0].isNotNull(), keyed)


def is_json_object(body: str | Column) -> Column:
    """True when the whole text is one JSON object."""
    return parse_body(body).isNotNull()


def _typed_field(v: Column, key: str, spark_type: str) -> Column:
    """Read one key of a JSON object with strict typing.

    A missing key, a JSON null or a value of another JSON type gives null.
    Strings stay as decoded text ('' kept); numbers accept any JSON number for
    double fields but only integers (that fit) for int fields.
    """
    value = F.try_element_at(v, F.lit(key))
    kind = F.schema_of_variant(value)
    if spark_type == "string":
        ok = kind == "STRING"
    elif spark_type == "boolean":
        ok = kind == "BOOLEAN"
    elif spark_type == "int":
        ok = kind == "BIGINT"
    elif spark_type == "double":
        ok = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL") | (kind == "FLOAT")
    else:
        raise ValueError(spark_type)
    return F.when(ok, F.try_variant_get(value, "$", spark_type))


# JSON key read for each description field.
DESCRIPTION_KEYS = {
    "overview": "overview",
    "tag_line": "tagline",
    "adult": "adult",
    "original_language": "original_language",
    "release_date": "release_date",
    "vote_count": "vote_count",
    "vote_average": "vote_average",
}


def description_from_parsed(parsed: str | Column) -> Column:
    """The seven-field description from a body already parsed by `parse_body`.

    A body that is null or not a JSON object gives a null struct.
    """
    v = col(parsed)
    fields = [
        _typed_field(v, DESCRIPTION_KEYS[f.name], f.dataType.simpleString()).alias(f.name)
        for f in DESCRIPTION.fields
    ]
    return F.when(v.isNotNull(), F.struct(*fields))


def description_from_json(body: str | Column) -> Column:
    """Decode a metadata response body into the seven-field description struct."""
    return description_from_parsed(parse_body(body))


def null_description() -> Column:
    return F.lit(None).cast(DESCRIPTION)
