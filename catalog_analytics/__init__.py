"""Spark analytics for a toy-set catalog, its reviews and its retail prices.

The package lands raw catalog exports, review-service responses, product
pages and price workbooks as Parquet tables, stages and cleans them, and
publishes a per-set table of rating statistics and euro price ranges,
together with data checks and a set of analyses over the same tables.

Layout:

* ``functions``  -- ``Column -> Column`` builders (casts, money, HTML, URLs).
* ``operators``  -- generic DataFrame operators (argmin per key, graph walks,
  connected components, similarity search, quantiles, data checks).
* ``sources``    -- readers and writers (CSV exports, workbooks, snapshots).
* ``plans``      -- the domain models and analyses built from the above.
* ``streaming``  -- Structured Streaming versions of the ingestion jobs.
* ``jobs``       -- one function per published query, over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (workbook parsing, pandas functions) are
# shipped with their tasks by value, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
