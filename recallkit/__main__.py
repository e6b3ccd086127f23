"""Run one job: ``python -m recallkit JOB TABLES_DIR [--out PATH] [--format parquet]``.

Works the same under ``spark-submit``.  Without ``--out`` the first rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import recallkit.jobs
from recallkit.session import build_session


def find_job(name: str):
    """The job function called ``name`` in the ``recallkit.jobs`` modules."""
    for info in pkgutil.iter_modules(recallkit.jobs.__path__):
        module = importlib.import_module(f"recallkit.jobs.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="recallkit", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"recallkit-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
