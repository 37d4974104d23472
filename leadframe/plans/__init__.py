"""The lead jobs: each module holds DataFrame-level functions and ``*_job(spark, root)`` runners."""
