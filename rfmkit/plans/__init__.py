"""Jobs: read a data folder, run operators, return (and where asked, write) results.

Every public function here takes ``(spark, data_dir)`` where ``data_dir`` holds
``invoice_lines.parquet``, ``line_feed.parquet`` and ``invoice_csv.parquet``.
"""
