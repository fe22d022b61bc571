"""End-to-end jobs. Each module exposes ``run_<query>(spark, root)`` functions that read a
folder of tables and return the query's DataFrame, plus writers for the job's outputs."""
