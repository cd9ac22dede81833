"""End-to-end jobs and the report entry points taking ``(spark, folder)``."""
