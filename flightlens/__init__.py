"""flightlens: airline operations analytics on Spark DataFrames.

The package answers questions about flight tables (which airlines share
airports, who cancels most, how long routes take), writes and audits the
JSON reports those analyses produce, and tracks the jobs that run them.

Layout:

* ``functions`` - column expressions (flag reading, date ranges, text formats,
  JSON report shapes).
* ``sources`` - readers for the flight text file, flight CSV extracts and
  stored tables.
* ``operators`` - lazy DataFrame -> DataFrame analytics.
* ``plans`` - jobs that read named tables or files, write results and keep
  stored state between runs.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
