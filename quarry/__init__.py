"""quarry: pattern mining and predictive modelling as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - reading and writing lines, CSV, whole files and tables.
* ``functions`` - Column-expression helpers (string cleaning, splits, hashing).
* ``operators`` - DataFrame -> DataFrame building blocks (baskets, records,
  text features, models, metrics, clustering, topics).
* ``plans``     - end-to-end jobs over named input tables, one per use case.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every function takes DataFrames or paths and returns DataFrames (or fitted
``pyspark.ml`` models); nothing here creates a session or prints.
"""

__version__ = "0.1.0"
