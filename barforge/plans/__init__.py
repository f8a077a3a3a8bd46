"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a
DataFrame; jobs with side effects also take the folders they write to."""
