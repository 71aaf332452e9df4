"""Run one named report from the command line.

    python -m auditflow <report> <tables_dir> [--out PATH] [--show N]

``tables_dir`` holds ``request_log.parquet``, ``log_lines.parquet`` and
``process_starts.parquet``.  With ``--out`` the report is written there as
Parquet (replacing what was there); otherwise its first rows are printed.
Reports are the functions of ``auditflow.plans.queries`` and
``auditflow.streaming.queries``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from auditflow.plans import queries as batch_queries
from auditflow.session import RECOMMENDED_CONF
from auditflow.streaming import queries as stream_queries


def reports() -> dict:
    found = {}
    for module in (batch_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = reports()
    parser = argparse.ArgumentParser(prog="python -m auditflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"auditflow-{args.report}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.report](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
