"""Ready-made jobs over the platform's raw tables, one function per question.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables
as ``<name>.parquet``, and returns a lazy DataFrame.
"""
