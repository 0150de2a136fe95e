"""DataFrame-to-DataFrame operators: reshaping, profiles, rating statistics, the
catalog, approximate analytics, rating models, clustering and the user upsert."""
