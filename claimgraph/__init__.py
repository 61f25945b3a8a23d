"""Knowledge graphs with evidence provenance on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` the
readers and writers, ``plans`` the batch jobs and reports, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
