"""The jobs: each public ``*_job(spark, landing_dir)`` reads a landing folder and returns a DataFrame."""
