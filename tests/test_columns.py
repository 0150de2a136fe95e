"""Column expressions on small hand-made rows, odd values included."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from cinelytics.functions import columns as C
from cinelytics.operators import ratings, reshape


def test_valid_rating_accepts_only_half_stars_in_range(spark):
    values = [0.5, 1.0, 4.5, 5.0, 0.0, 5.5, -1.0, 10.0, 2.25, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r[0] for r in df.select(C.valid_rating("r")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_blank_detection_covers_unicode_white_space(spark):
    values = ["", " ", "\t\n", " ", "　 ", "x", " x ", None, "​"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.is_blank("s")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False]


def test_split_genres_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("A|B",), ("",), ("A||B",), ("|",), (None,)], "g string")
    got = [r[0] for r in df.select(C.split_genres("g")).collect()]
    assert got == [["A", "B"], [""], ["A", "", "B"], ["", ""], None]


def test_hash_bucket_is_md5_of_seeded_key(spark):
    rows = [(1, 10), (42, 7), (123456789, 2147483647)]
    df = spark.createDataFrame(rows, "u bigint, m bigint")
    got = [r[0] for r in df.select(C.hash_bucket("42", "u", "m")).collect()]
    want = [int(hashlib.md5(f"42:{u}:{m}".encode()).hexdigest()[:8], 16) % 100 for u, m in rows]
    assert got == want


def test_description_decoding_is_strictly_typed(spark):
    # Made-up metadata responses, one per oddity.
    bodies = [
        json.dumps({"overview": "A é \"q\"", "tagline": None, "adult": False, "original_language": "en",
                    "release_date": "", "vote_count": 12, "vote_average": 7, "extra": [1]}),
        '{"overview": 123, "tagline": {"x": 1}, "adult": "true", "vote_count": "12", "vote_average": 7.5}',
        '{"vote_count": 3000000000, "vote_average": 1e2}',
        '{"overview": "trunc',
        "[1, 2]",
        "  {}",
        None,
        '\n\t{"overview": "after white space"}',
        '{"overview": "x"} trailing',
        '{"overview": "x"}, {"overview": "y"}',
        '{"adult": true, "overview": "x", "adult": true}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(C.description_from_json("body").alias("d"), C.is_json_object("body").alias("o")).collect()
    d0 = rows[0]["d"]
    assert d0 == (("A é \"q\"", None, False, "en", "", 12, 7.0))
    d1 = rows[1]["d"]
    assert (d1.overview, d1.tag_line, d1.adult, d1.vote_count, d1.vote_average) == (None, None, None, None, 7.5)
    assert rows[2]["d"].vote_count is None and rows[2]["d"].vote_average == 100.0
    assert [r["d"] is None for r in rows[3:]] == [True, True, False, True, False, True, True, False]
    assert [r["o"] for r in rows] == [True, True, True, False, False, True, False, True, False, False, True]
    assert rows[7]["d"].overview == "after white space"


def test_dot_and_squared_distance(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, -5.0, 6.0])], "a array<double>, b array<double>")
    row = df.select(C.dot("a", "b"), C.squared_distance("a", "b")).first()
    assert row[0] == 1 * 4 - 2 * 5 + 3 * 6
    assert row[1] == 9 + 49 + 9


USERS_DDL = "_id bigint, gender string, age int, occupation string, zip string, movies array<struct<movieId:bigint,rating:int,ratedAt:timestamp>>"


def _t(h):
    return dt.datetime(2020, 1, 1, h)


def test_flatten_and_triples_skip_empty_arrays_but_keep_null_fields(spark):
    users = spark.createDataFrame(
        [
            (1, "F", 25, "writer", None, [(10, 5, _t(1)), (20, None, _t(2)), (None, 3, _t(3)), (10, 4, _t(4))]),
            (2, None, None, None, None, []),
            (3, None, None, None, None, None),
        ],
        USERS_DDL,
    )
    flat = reshape.flatten_ratings(users).collect()
    assert len(flat) == 4
    triples = reshape.rating_triples(users).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in triples) == [(1, 10, 4.0), (1, 10, 5.0)]


def test_rating_triples_refuse_ids_beyond_32_bits(spark):
    users = spark.createDataFrame([(2**31, None, None, None, None, [(1, 5, _t(1))])], USERS_DDL)
    try:
        reshape.rating_triples(users).collect()
    except Exception as e:
        assert "32 bits" in str(e)
    else:
        raise AssertionError("a 33-bit id must fail")


def test_explode_genres_and_link_movies_keep_pieces_and_repeats(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama||drama"), (2, "B", ""), (3, "C", None), (4, "D", "Comedy")],
        "_id bigint, title string, genres string",
    )
    pieces = sorted((r._id, r.genre) for r in reshape.explode_genres(movies).collect())
    assert pieces == [(1, ""), (1, "Drama"), (1, "drama"), (2, ""), (4, "Comedy")]
    links = spark.createDataFrame(
        [("a", 1, None, " 100"), ("b", 1, None, " 100"), ("c", 2, None, ""), ("d", 3, None, None),
         ("e", 9, None, "900"), ("f", None, None, "5")],
        "_id string, movieId bigint, imdbId string, tmdbId string",
    )
    linked = sorted((r._id, r.tmdbId) for r in reshape.link_movies(movies, links).collect())
    assert linked == [(1, " 100"), (1, " 100")]


def test_train_test_split_is_independent_of_partitioning(spark):
    rows = [(u, m, 3.0) for u in range(1, 40) for m in range(1, 30)]
    a = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float")
    b = a.repartition(7).sortWithinPartitions(F.rand(3))
    sa = {(r.user_id, r.movie_id): r.split for r in reshape.train_test_split(a).collect()}
    sb = {(r.user_id, r.movie_id): r.split for r in reshape.train_test_split(b).collect()}
    assert sa == sb
    share = sum(v == "train" for v in sa.values()) / len(sa)
    assert 0.7 < share < 0.9


def test_filter_by_key_takes_a_value_or_a_key_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (2, "d")], "_id bigint, v string")
    assert sorted(r.v for r in reshape.filter_by_key(df, "_id", 2).collect()) == ["b", "d"]
    keys = spark.createDataFrame([(3,), (3,), (9,)], "k bigint")
    assert [r.v for r in reshape.filter_by_key(df, "_id", keys).collect()] == ["c"]


def test_rmse_ignores_rows_without_a_prediction(spark):
    from cinelytics.operators import recommend

    df = spark.createDataFrame([(5.0, 4.0), (1.0, 3.0), (2.0, None)], "rating double, score double")
    assert recommend.rmse(df).first().rmse == (2.5) ** 0.5


def test_utc_buckets_ignore_the_session_time_zone(spark):
    # 2026-03-01 23:30 UTC is already March 2nd in India and still March 1st in UTC.
    instant = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "ts timestamp")
            row = df.select(
                C.utc_date("ts").alias("d"),
                (F.unix_micros(C.utc_hour_start("ts")) / 1_000_000).cast("long").alias("h"),
            ).first()
            assert row.d == dt.date(2026, 3, 1), zone
            assert row.h == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_user_ranked_ratings_order_nulls_last_and_ties_by_movie(spark):
    users = spark.createDataFrame(
        [(7, None, None, None, None,
          [(30, 2, _t(5)), (20, None, _t(1)), (10, 2, _t(3)), (40, 5, _t(2)), (10, 1, _t(4))]),
         (8, None, None, None, None, None)],
        USERS_DDL,
    )
    movies = spark.createDataFrame([(10, "Ten", "A"), (30, "Thirty", "B")], "_id bigint, title string, genres string")
    low = [(r["rank"], r.movie_id, r.rating, r.title) for r in ratings.user_ranked_ratings(users, movies, 7, 20).collect()]
    assert low == [(1, 10, 1, "Ten"), (2, 10, 2, "Ten"), (3, 30, 2, "Thirty"), (4, 40, 5, None), (5, 20, None, None)]
    high = [r.movie_id for r in ratings.user_ranked_ratings(users, movies, 7, 3, ascending=False).collect()]
    assert high == [40, 10, 30]
    assert ratings.user_ranked_ratings(users, movies, 8, 20).count() == 0
    assert ratings.user_ranked_ratings(users, movies, 99, 20).count() == 0
