"""postlens: social-media post analytics on Spark.

Posts are collected by keyword searches, travel through a message topic and are
labelled with a linear sentiment model.  Every job here is a composition of
DataFrame transforms, shared between batch tables and Structured Streaming.

Sub-packages:

* ``functions`` -- Column expressions: text cleaning, count and time parsing,
  JSON and binary encoding.
* ``operators`` -- DataFrame -> DataFrame transforms: normalising, ranking,
  reply threads, sentiment scoring, delivery reports.
* ``sources``   -- readers and writers: tables, topics, stored pages, feed
  files, the search index.
* ``streaming`` -- long-running jobs built on ``readStream``/``writeStream``.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Code that runs inside tasks (Arrow UDFs, mapInPandas) is shipped with the
# tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
