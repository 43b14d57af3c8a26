"""Run one job over a folder of tables: ``python -m clickscope JOB FOLDER [OUTPUT]``."""

from __future__ import annotations

import sys

from clickscope.jobs import find_job
from clickscope.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    name, folder = argv[0], argv[1]
    job = find_job(name)
    if job is None:
        print(f"unknown job: {name}")
        return 2
    spark = build_session()
    result = job(spark, folder)
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
