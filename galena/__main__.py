"""Run one job from the command line and write its result as Parquet.

    python -m galena <module> <job> <input folder> <output folder>

e.g. ``python -m galena warehouse customer_report /data/gold /data/reports/customers``
runs ``galena.plans.warehouse.customer_report_job`` on the tables below the
input folder. The session comes from the launcher (spark-submit) or local
defaults.
"""

from __future__ import annotations

import importlib
import sys

from galena.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 4:
        print(__doc__)
        return 2
    module, job, source, target = argv
    fn = getattr(importlib.import_module(f"galena.plans.{module}"), f"{job}_job", None)
    if fn is None:
        print(f"no job {job!r} in galena.plans.{module}")
        return 2
    spark = build_session(app_name=f"galena-{job}")
    fn(spark, source).write.mode("errorifexists").parquet(target)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
