"""Whole jobs: ``job(spark, data_dir) -> DataFrame``."""
