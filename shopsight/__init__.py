"""shopsight: marketplace browsing, search and order analytics on Spark.

The package builds lazy DataFrame plans over raw marketplace tables:

* ``sources``   declared input schemas, validated readers and result storage;
* ``functions`` column expressions (text cleaning, code decoding, stand-in vectors);
* ``operators`` the DataFrame -> DataFrame building blocks (searches, funnel,
  orders, segments, cohorts, catalogue, vectors, neighbour search, profiles);
* ``plans``     end-to-end jobs that chain operators and store their results;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

from shopsight.config import AnalysisWindow, DEFAULT_WINDOW

__all__ = ["AnalysisWindow", "DEFAULT_WINDOW"]
