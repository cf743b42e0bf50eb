"""Load reports from the command line; the process ends with 1 when a group failed.

``python -m shoplens all --mes <folder> --sap <folder> --warehouse <folder>``, or the same arguments
behind ``spark-submit``. Groups that aren't selected need no folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoplens.plans import load
from shoplens.sources.tables import TableSource


def main(arguments: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description="Load reports into their target tables.")
    parser.add_argument("selection", choices=sorted(load.SELECTIONS))
    parser.add_argument("--mes", help="folder of the shop-floor tables")
    parser.add_argument("--sap", help="folder of the ERP tables")
    parser.add_argument("--warehouse", required=True, help="folder of the targets and the audit log")
    parser.add_argument("--database", help="catalog database in which the targets are published as tables")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="run time, as 2026-07-01T06:00:00 (default: now)")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("shoplens").getOrCreate()
    sources = {group: TableSource(spark, folder) for group in ("mes", "sap") if (folder := getattr(given, group))}
    try:
        outcome = load.etl_run(spark, given.selection, sources, given.warehouse, given.as_of, given.database).first()
    except load.ConfigError as exc:
        print(exc, file=sys.stderr)
        return 1
    print(outcome.asDict())
    return outcome.exit_code


if __name__ == "__main__":
    sys.exit(main())
