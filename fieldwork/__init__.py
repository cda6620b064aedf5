"""fieldwork: DataFrame jobs that take raw tables and streams to clean tables,
profiles, features, models and predictions on Apache Spark.

Every job is a plain function over Spark DataFrames. Jobs that persist
something (models, training files, histories) write below the job output
folder returned by :func:`fieldwork.session.output_dir`.
"""

__version__ = "0.1.0"
