"""hitparade: music-chart analytics on Apache Spark.

The package turns raw chart deliveries (CSV lines, loaded chart rows,
restatements) into clean chart history and the reports a chart dashboard
shows, using DataFrame plans that Spark distributes, prunes and optimizes.

Layout:

* ``functions`` - column expressions (missing values, chart days, CSV fields).
* ``sources``   - readers for the chart tables, chart CSV lines and CSV files.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - complete jobs ``job(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the load and report jobs.
"""

__version__ = "0.1.0"
