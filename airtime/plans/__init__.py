"""Spark jobs, organised by domain.

Each module defines DataFrame transforms, followed by jobs. A job takes the Spark session and the
raw table directory and returns its result. Jobs that write output also take a `target` directory,
which defaults to a new directory under `spark.checkpoint.dir`.
"""
