"""Preconfigured plans that run the library's jobs on a directory of landed tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The
tables are listed in ``tollwatch.sources.tables``. Streaming jobs run until all available data is
processed. Plans never modify their input: they write to a new directory under
``spark.checkpoint.dir`` that lasts for the application's lifetime. To persist the output, call the
job directly.
"""
