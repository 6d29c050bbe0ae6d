"""Jobs: functions of ``(spark, data_dir)`` that read the input tables, run operators and write outputs.

``data_dir`` is a folder holding one Parquet table per name
(``transaction_feed.parquet``, ``landing_lines.parquet``, ...). Outputs go to
the warehouse folder described in ``ledgerlens.session``.
"""
