"""Runnable jobs and reports: each public function takes ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that store layers write them under a fresh folder inside the session's
shared checkpoint folder and return what they stored, read back from storage.
"""
