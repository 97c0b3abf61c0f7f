"""Jobs composed from the operators: loads, refreshes, weekly replays and query entry points.

Every public function named after a job takes ``(spark, sf_dir)``, where
``sf_dir`` is the folder holding the landed tables ``title_dump``,
``feed_pages`` and ``genre_codes`` (one Parquet table each).
"""
