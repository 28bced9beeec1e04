"""Ready-made jobs: each takes a Spark session and a folder of Parquet tables
(``feed_trips``, ``stops``, ``stop_times``, ``trips``, ``shapes``) and returns
one report as a lazy DataFrame."""
