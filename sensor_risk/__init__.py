"""sensor_risk: machine-failure risk analytics on Spark DataFrames.

The package prepares and profiles sensor readings, trains and evaluates
classifiers with MLlib, scores delivered stream records in batch or with
Structured Streaming, measures data drift and answers time-windowed questions
about risk, alerts and throughput.

Layout:
    sources/    reading and writing tables, files and streams
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that take (spark, data_dir)
    streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
