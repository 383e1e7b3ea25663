"""End-to-end reports.  Each job is a function of ``(spark, root)``."""
