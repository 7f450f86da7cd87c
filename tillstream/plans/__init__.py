"""End-to-end jobs and reports over the shop's tables, grouped by domain.

Each function takes a SparkSession and the data directory, and returns its result. Jobs that write
output use ``target`` if given, or a new directory under ``spark.checkpoint.dir``, and return the
output as read back. Functions named ``..._stream`` replay the archived topic through a streaming job.

Plans whose result can be specified exactly have a reference SQL file of the same name next to
their code.
"""
