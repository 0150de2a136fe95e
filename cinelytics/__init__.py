"""cinelytics: a PySpark library for a movie-rating recommender's data.

It reads nested user and movie collections, flattens and profiles them,
links and enriches the movie catalog from raw metadata responses, trains and
tunes ALS rating models, ranks popular movies for users, clusters feature
vectors with k-means, and ingests a live rating log with Structured Streaming.

Every operator is a plain function from DataFrames to a lazy DataFrame; only
model fits and table writes start Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
