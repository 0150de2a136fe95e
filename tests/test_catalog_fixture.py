"""The catalog path on a hand-made fixture with exact expected answers."""

import datetime as dt

import pytest

from cinelytics.operators import catalog, profile, reshape


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(
        [(10, "Alpha", "Action|Comedy"), (20, "Beta", "Comedy"), (30, "Gamma", ""), (40, "Delta", None),
         (50, "Epsilon", "Drama"), (60, "Zeta", "Drama")],
        "_id bigint, title string, genres string",
    )
    links = spark.createDataFrame(
        [("l1", 10, "tt1", "100"), ("l2", 20, "tt2", "200"), ("l3", 30, None, ""), ("l4", 40, None, None),
         ("l5", 50, "tt5", "500"), ("l6", 77, None, "700"), ("l7", 20, "tt2", "200")],
        "_id string, movieId bigint, imdbId string, tmdbId string",
    )
    # Made-up service responses: a good body, one with null and empty fields, a
    # truncated body, a failure then success, and a 404.
    payloads = spark.createDataFrame(
        [
            ("100", _t(1), 503, None),
            ("100", _t(2), 200, '{"overview":"A \\"big\\" day","tagline":"Go","adult":false,"original_language":"en","release_date":"1995-10-30","vote_count":12,"vote_average":7.5,"extra":1}'),
            ("200", _t(1), 200, '{"overview":"","tagline":null,"adult":true,"original_language":"fr","release_date":"","vote_count":0,"vote_average":0}'),
            ("500", _t(1), 200, "{oops"),
            ("700", _t(1), 404, None),
            ("700", _t(1), 404, None),
        ],
        "tmdbId string, fetched_at timestamp, status int, body string",
    )
    return movies, links, payloads


def test_enriched_catalog_keeps_failed_lookups_with_errors(tables):
    movies, links, payloads = tables
    rows = sorted(catalog.enriched_catalog(movies, links, payloads).collect(), key=lambda r: (r._id, r.tmdbId))
    assert [(r._id, r.tmdbId, r.error) for r in rows] == [
        (10, "100", None), (20, "200", None), (20, "200", None), (50, "500", "malformed"),
    ]
    alpha = rows[0].description
    assert (alpha.overview, alpha.tag_line, alpha.vote_count, alpha.vote_average) == ('A "big" day', "Go", 12, 7.5)
    beta = rows[1].description
    assert (beta.overview, beta.tag_line, beta.adult, beta.release_date, beta.vote_average) == ("", None, True, "", 0.0)
    assert rows[3].description is None


def test_null_audit_and_blank_counts(tables):
    flat = profile.flatten_description(catalog.enriched_catalog(*tables))
    audit = profile.non_null_counts(flat).first().asDict()
    assert audit == {"n_rows": 4, "genres": 4, "overview": 3, "adult": 3, "original_language": 3,
                     "release_date": 3, "vote_count": 3, "vote_average": 3}
    blanks = {r.column_name: (r.n_null, r.n_blank) for r in profile.empty_string_counts(flat).collect()}
    assert blanks["overview"] == (1, 2) and blanks["tag_line"] == (3, 0) and blanks["release_date"] == (1, 2)


def test_fetch_failures_name_the_reason(tables):
    _, links, payloads = tables
    got = {r.tmdbId: (r.reason, r.last_status) for r in catalog.fetch_failures(links, payloads).collect()}
    assert got == {"500": ("malformed", 200), "700": ("not_found", 404)}


def test_latest_payloads_count_attempts_once_per_request(tables):
    _, _, payloads = tables
    got = {r.tmdbId: (r.n_attempts, r.n_failed, r.fetched_at) for r in catalog.latest_payloads(payloads).collect()}
    assert got == {"100": (2, 1, _t(2)), "200": (1, 0, _t(1)), "500": (1, 0, _t(1))}


def test_refresh_equals_a_fresh_build_and_is_idempotent(spark, tables):
    movies, links, payloads = tables
    later = spark.createDataFrame(
        [("500", _t(5), 200, '{"overview":"fixed","vote_count":3}'), ("200", _t(5), 500, None)],
        "tmdbId string, fetched_at timestamp, status int, body string",
    )
    stored = catalog.enriched_catalog(movies, links, payloads)
    merged = catalog.refresh_catalog(stored, later)
    fresh = catalog.enriched_catalog(movies, links, payloads.unionByName(later))

    def rows(df):
        return sorted((r._id, r.tmdbId, str(r.description), r.error) for r in df.collect())

    assert rows(merged) == rows(fresh)
    assert rows(catalog.refresh_catalog(merged, later)) == rows(fresh)


def test_orphans_and_link_quality(tables):
    movies, links, _ = tables
    assert [r._id for r in catalog.orphan_links(movies, links).collect()] == ["l6"]
    report = {r.issue: r.n for r in catalog.link_quality_report(movies, links).collect()}
    assert report == {"null_movie_id": 0, "orphan": 1, "null_external_id": 1, "empty_external_id": 1,
                      "non_numeric_external_id": 0, "repeated_link": 1, "shared_external_id": 0,
                      "movie_without_link": 1}
    assert sorted(r._id for r in reshape.link_movies(movies, links).collect()) == [10, 20, 20, 50]
