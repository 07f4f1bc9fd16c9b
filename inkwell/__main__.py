"""Run one job from the command line.

    python -m inkwell plans.relational.post_details /data/blog --show 20
    python -m inkwell streaming.jobs.live_counters /data/blog --out /data/out/live

The job is named by its module path under ``inkwell`` and must take
``(spark, data_dir)``.  With ``--out`` the result is written there as
Parquet; otherwise ``--show`` rows are printed.  ``--master`` and
``--checkpoint-dir`` are only needed outside a configured cluster session.
"""

from __future__ import annotations

import argparse
import importlib

from inkwell.session import build_session


def _job(path: str):
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(f"inkwell.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m inkwell", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.relational.post_details")
    parser.add_argument("data_dir", help="folder holding the tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, when the cluster names none")
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, "inkwell", extra=extra)
    result = _job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
