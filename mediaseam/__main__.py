"""Command line: run one job over a folder of collector tables.

    python -m mediaseam <job> <tables_dir> [--out PATH] [--master URL] [--show N]

``<job>`` is any job of ``jobs``, ``collector``, ``refreshes`` or ``streams`` in
``mediaseam.plans`` (``python -m mediaseam --list`` prints them).
With ``--out`` the result is written as Parquet, otherwise ``--show`` rows are
printed. Under ``spark-submit`` the master comes from the submission.
"""

from __future__ import annotations

import argparse
import inspect

from mediaseam.plans import collector, jobs, refreshes, streams
from mediaseam.session import build_session


def available_jobs() -> dict:
    """Functions ``(spark, base, ...) -> DataFrame`` of the job modules."""
    candidates = [(n, f) for m in (jobs, collector, refreshes) for n, f in vars(m).items()
                  if inspect.isfunction(f) and f.__module__ == m.__name__]
    candidates += [(n, getattr(streams, n)) for n in streams.__all__]
    found = {}
    for name, fn in candidates:
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if (not name.startswith("_") and [p.name for p in params[:2]] == ["spark", "base"] and runnable
                and sig.return_annotation in ("DataFrame", "DataFrame | None")):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mediaseam", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = build_session(args.master, app_name=f"mediaseam-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
