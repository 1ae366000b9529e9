"""Runnable jobs and report queries over a data folder of Parquet tables.

Each public function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the tables (``readings``, ``athletes``, ``topic_messages``,
``offset_commits``, ``events``), and returns a DataFrame.
"""
