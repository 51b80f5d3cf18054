"""Command line: ``python -m staffscope <job> <data_dir>`` shows a job's result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from staffscope.plans.reports import store_selection
from staffscope.session import build_session


CHOICES = ("departments", "department", "role_level", "cohort", "baseline", "threshold", "store")


def available_jobs() -> dict[str, object]:
    jobs = {}
    for pkg_name in ("staffscope.plans", "staffscope.streaming"):
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg_name}.{info.name}")
            for name in dir(mod):
                fn = getattr(mod, name)
                if name.startswith("run_") and getattr(fn, "__module__", "") == mod.__name__:
                    jobs[name[4:]] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="staffscope")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--master", default=None)
    choices = parser.add_argument_group("choices", "for the jobs that take them")
    choices.add_argument("--departments", nargs="+", help="departments to report on, for every job on the HR tables")
    choices.add_argument("--department", help="one department")
    choices.add_argument("--role-level", type=int, help="one role level")
    choices.add_argument("--cohort", help="an acquisition cohort")
    choices.add_argument("--baseline", help="the cohort to compare with")
    choices.add_argument("--threshold", type=float, help="response rate of low responders")
    choices.add_argument("--store", help="folder of earlier runs to carry on from")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    job = jobs[args.job]
    chosen = {name: value for name in CHOICES if (value := getattr(args, name)) is not None}
    taken = inspect.signature(job).parameters.keys()
    selection = chosen.pop("departments", None) if "departments" not in taken else None
    unknown = chosen.keys() - taken
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    data_dir = store_selection(spark, args.data_dir, selection) if selection else args.data_dir
    job(spark, data_dir, **chosen).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
