"""Built-in queries that take a SparkSession and a folder of Parquet inputs and return a DataFrame.

Queries that also write output accept an ``output_folder``, which defaults to a new folder
under ``spark.checkpoint.dir``.
"""
