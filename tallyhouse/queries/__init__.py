"""Entry points that expose each analysis as a function of ``(spark, data_dir)`` over raw Parquet tables.

Jobs that publish or persist tables write to a new directory under ``spark.checkpoint.dir``.
To set the output directory or other parameters, call the underlying job directly.
"""
