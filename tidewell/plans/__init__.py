"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` and the reference SQL the tests compare with."""
