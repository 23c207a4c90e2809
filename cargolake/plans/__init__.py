"""End-to-end jobs: read a folder of shipping tables, run operators, and
write or return the result.  Each job takes ``(spark, data_dir)``."""
