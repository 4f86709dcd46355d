"""Runnable jobs and reports over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` plus keyword
parameters with the defaults of the packaged reports, reads the tables it
needs from ``data_dir`` (``<table>.parquet``) and returns a lazy DataFrame.
Jobs that maintain tables write them under the session's shared checkpoint
folder (see :mod:`adbeta.plans.workspace`) and return the table as written.
"""
