"""Runnable jobs. Each public job takes ``(spark, root, **params)`` where ``root`` is the folder
holding the stored tables, and returns a lazy DataFrame; nothing is collected."""
