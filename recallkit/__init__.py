"""recallkit: Spark-native processing of product-recall enforcement reports.

The package loads monthly recall reports (paged JSON service answers and
landed JSON files), types and cleans them, derives recall duration, risk and
per-location rows, projects reporting marts, and answers analytical questions
over the curated data.  Every operator is a plain function from DataFrame to
DataFrame so that Catalyst sees one declarative plan per job.

Layout:
  functions/  column expressions (date and integer parsing, text normalisation)
  operators/  DataFrame -> DataFrame transforms and reports
  sources/    readers (JSON layouts, CSV, file manifests, the paged service)
  sinks/      writers (landing pages, monthly partitions, CSV exports)
  plans/      multi-step batch jobs (curation, marts, monthly ingest)
  streaming/  Structured Streaming jobs (incremental curation, alerts, counts)
  jobs/       one entry point per report, taking (spark, tables_dir)
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship the package's functions and classes to Python workers by value, so
    # UDFs and data sources work on executors that do not have it installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
