"""eventide: batch and streaming clickstream analytics on Spark DataFrames.

The library is a set of functions from DataFrames to DataFrames:

* ``eventide.session``   - session settings and the shared checkpoint folder
* ``eventide.tables``    - loaders for the clickstream tables
* ``eventide.functions`` - scalar helpers (word splitting, parsing, time) and UDFs
* ``eventide.operators`` - ordered scans, windows, ranking, joins, changelogs,
  watermarks and keyed state rebuilt as DataFrame plans
* ``eventide.sources``   - line, CSV, JSON and broker-record decoding
* ``eventide.sinks``     - file, keyed-store and topic-shaped writers
* ``eventide.streaming`` - Structured Streaming forms of the jobs
* ``eventide.plans``     - the named jobs, each ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
