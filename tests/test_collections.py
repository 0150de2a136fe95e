"""Reading and writing nested collections: round trips, upserts and SQL over views."""

import os
import tempfile


from cinelytics.operators import profile
from cinelytics.sources.collections import (
    read_collection,
    read_table,
    register_views,
    schema_fields,
    upsert_by_key,
    write_collection,
)
from cinelytics.sources.schemas import USERS
from tests.oracle import canon_rows


def test_nested_users_survive_parquet_and_json_round_trips(spark, data_root):
    users = read_table(spark, f"{data_root}/odd", "users")
    want = canon_rows(users.collect())
    work = tempfile.mkdtemp(prefix="roundtrip-")
    for fmt in ("parquet", "json"):
        path = os.path.join(work, fmt)
        write_collection(users, path, fmt=fmt)
        back = read_collection(spark, path, schema=USERS, fmt=fmt)
        assert canon_rows(back.collect()) == want, fmt


def test_upsert_replaces_whole_documents_by_key(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "_id bigint, v string")
    updates = spark.createDataFrame([(2, "B"), (4, "D")], "_id bigint, v string")
    got = sorted(tuple(r) for r in upsert_by_key(stored, updates, ["_id"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    again = sorted(tuple(r) for r in upsert_by_key(upsert_by_key(stored, updates, ["_id"]), updates, ["_id"]).collect())
    assert again == got


def test_sql_over_views_equals_the_dataframe_operator(spark, data_root):
    base = f"{data_root}/sf0.01"
    views = register_views(spark, base, ["users"], prefix="t_")
    by_sql = spark.sql(f"SELECT gender, count(*) AS n FROM {views['users']} GROUP BY gender")
    by_api = profile.gender_distribution(read_table(spark, base, "users"))
    assert canon_rows(by_sql.collect()) == canon_rows(by_api.collect())


def test_schema_report_lists_nested_fields_after_their_parent():
    paths = [p for p, _, _ in schema_fields(USERS)]
    assert paths == ["_id", "gender", "age", "occupation", "zip", "movies",
                     "movies[].movieId", "movies[].rating", "movies[].ratedAt"]
    types = dict((p, t) for p, t, _ in schema_fields(USERS))
    assert types["movies"] == "array<struct<movieId:bigint,rating:int,ratedAt:timestamp>>"
    assert types["movies[].ratedAt"] == "timestamp"
