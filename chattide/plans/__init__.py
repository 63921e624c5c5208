"""Batch jobs and reports.

Each job takes `(spark, data_dir)` and reads its input tables from that directory. It delegates to a
DataFrame transformation in the same module, which can be reused with other sources. Jobs that write
output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
