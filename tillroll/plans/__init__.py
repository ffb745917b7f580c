"""End-to-end jobs: one function per report, check or load, taking ``(spark, data_dir)``."""
