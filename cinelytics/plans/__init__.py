"""Named jobs over a folder of collections, one per task, each taking (spark, base_dir)."""
