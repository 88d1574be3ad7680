"""Spark jobs that turn subscriber order exports into recommender training data.

Subpackages:

* ``functions`` - column expressions for positional text records
* ``sources`` - input tables, delimited text readers and writers, output locations
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans`` - the jobs, each a function of a SparkSession and an input folder
* ``streaming`` - incremental ingestion of arriving export files
"""
