"""Named jobs. Each is ``f(spark, data_dir, **params) -> DataFrame`` over the
tables in ``data_dir`` (see :mod:`revmine.sources.tables`)."""
