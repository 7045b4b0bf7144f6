"""Batch jobs, grouped by domain.

Most take a SparkSession and the warehouse directory, then their study parameters, and return a DataFrame. Jobs
that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file named after a job is its reference query for the default parameters in
plain DuckDB SQL, and the tests compare the job's output against it.
"""
