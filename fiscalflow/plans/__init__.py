"""Jobs of ``(spark, data_dir)`` that read the stored tables and compose operators."""
