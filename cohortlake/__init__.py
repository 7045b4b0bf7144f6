"""Clinical cohort extraction and hospital analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations and ``sources`` readers and
writers. ``plans``, ``models`` and ``streaming`` combine them into the jobs that a data team runs.
"""
