"""ledgerlens: retail and side-domain analytics as Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (calendar, money, positional fields, SQL functions)
* ``operators``  reusable relational building blocks (ranking, keyed aggregation, graphs)
* ``sources``    readers and writers (tables, CSV, positional text, keyed stores, catalog)
* ``plans``      the batch jobs, one module per domain
* ``streaming``  topic readers, windowed stream jobs, archiving and publishing

Every job is a ``DataFrame -> DataFrame`` function with the business constants as keyword
defaults, plus a ``*_job(spark, data_dir)`` runner that reads the Parquet tables under
``data_dir``. Nothing collects rows to the driver.
"""

__version__ = "0.1.0"
