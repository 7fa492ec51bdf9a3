"""Run one job from the command line and write its result.

    python -m taxlens JOB SOURCE_DIR [--period P] [--out PATH] [--format parquet|csv|show]
    python -m taxlens monthly_refresh /data/raw --period 202506 --warehouse /data/wh

Options other than ``--out`` and ``--format`` are passed to the job as
keyword arguments, typed as the job declares them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session
from .sources.sinks import export_csv, write_table


def _value(job, name: str, text: str):
    """``text`` as the type that the job's parameter declares; ids and codes stay text."""
    declared = str(inspect.signature(job).parameters[name].annotation)
    if declared.startswith("bool"):
        return text.lower() in ("1", "true", "yes")
    return int(text) if declared.startswith("int") else float(text) if declared.startswith("float") else text


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m taxlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="where to write the result (default: show it)")
    parser.add_argument("--format", choices=["parquet", "csv", "show"], default=None)
    parser.add_argument("--master", help="Spark master, for local runs")
    known, rest = parser.parse_known_args(argv)
    kwargs = {}
    for flag, text in zip(rest[::2], rest[1::2]):
        name = flag.lstrip("-").replace("-", "_")
        kwargs[name] = _value(getattr(jobs, known.job), name, text)
    spark = build_session(known.master)
    df = getattr(jobs, known.job)(spark, known.source_dir, **kwargs)
    fmt = known.format or ("parquet" if known.out else "show")
    if fmt == "show":
        df.show(50, truncate=False)
    elif fmt == "csv":
        export_csv(df, known.out)
    else:
        write_table(df, known.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
