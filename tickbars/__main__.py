"""Run one job over a data folder from the command line.

    python -m tickbars JOB DATA_DIR [--out PATH] [--master local[8]] [--checkpoint-dir DIR]

JOB is a function name of ``tickbars.plans.batch`` or ``tickbars.plans.streams``
(``python -m tickbars --list`` prints them); where both have it, the streaming
job runs. The result is written as Parquet
to ``--out``, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tickbars.plans import batch, streams
from tickbars.session import build_session


def jobs() -> dict:
    out = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (fn.__module__ == module.__name__ and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not p.empty for p in params[2:])
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickbars", description="Run a tickbars job over a data folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
