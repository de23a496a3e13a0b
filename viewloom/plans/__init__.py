"""Jobs grouped by domain. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that produce files and reports write them when ``output_dir`` is set. Where a result can be
specified exactly, a reference SQL definition is stored next to the job for use in tests.
"""
