"""Run one job from the command line.

    python -m eventboard JOB DATA_DIR [--out PATH] [--format parquet] [--show N]

JOB is a job name from ``eventboard.plans`` or ``eventboard.streaming``
(for example ``status_board`` or ``status_board_stream``).  The result is
shown, or written to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["eventboard.plans.incidents", "eventboard.plans.stations", "eventboard.plans.transit",
           "eventboard.plans.trains", "eventboard.plans.ridership", "eventboard.streaming.incidents",
           "eventboard.streaming.transit", "eventboard.streaming.board", "eventboard.streaming.offsets"]


def find_job(name: str):
    """The job function called ``name``; stream jobs are looked up after batch jobs."""
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventboard", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from eventboard.session import build_session
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
