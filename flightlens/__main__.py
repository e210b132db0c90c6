"""Command line: ``spark-submit flightlens/__main__.py BASE_PATH`` (or ``python -m flightlens BASE_PATH``).

Runs the analysis over ``BASE_PATH/flights_data.txt`` and
``BASE_PATH/flights_data.csv`` and writes ``BASE_PATH/problem1`` and
``BASE_PATH/problem2``. Uses the session the submit command configures.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from flightlens.plans.report_jobs import run_analysis


def main(argv: list[str]) -> int:
    if len(argv) != 1:
        print("usage: flightlens BASE_PATH", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("flightlens-analysis").getOrCreate()
    try:
        run_analysis(spark, argv[0]).show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
