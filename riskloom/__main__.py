"""CLI entry point: ``python -m riskloom MODULE.JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import ast
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions taking ``(spark, data_dir)`` in ``modules`` (default: ``plans``)."""
    module_names = (
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    )
    jobs = {}
    for module in modules or map(importlib.import_module, module_names):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_candidate = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_candidate and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[f"{module.__name__.rpartition('.')[2]}.{name}"] = func
    return jobs


def parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs into kwargs. A dotted name overrides a nested config field."""
    parameters = inspect.signature(job).parameters
    kwargs: dict[str, Any] = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        name, *field_path = key.split(".")
        if not separator or name not in list(parameters)[2:]:
            options = ", ".join(list(parameters)[2:]) or "none"
            raise ValueError(
                f"cannot use {assignment!r}; the job's options are: {options}"
            )
        current = kwargs.get(name, parameters[name].default)
        kwargs[name] = _replace_nested_field(current, field_path, _value(raw_value))
    return kwargs


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run a job and either print its result or write it to Parquet."""
    jobs = discover_jobs(modules)
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="riskloom",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="arguments of the job"
    )
    parser.add_argument(
        "--result", metavar="PATH", help="store the result here, in a new folder"
    )
    args = parser.parse_intermixed_args(argv)
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; --help lists them")
    try:
        job_kwargs = parse_job_arguments(jobs[args.job], args.options)
    except (ValueError, TypeError) as error:
        parser.error(str(error))
    result = jobs[args.job](build_session(), args.data_dir, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _value(raw_value: str) -> Any:
    try:
        return ast.literal_eval(raw_value)
    except (ValueError, SyntaxError):
        return raw_value


def _replace_nested_field(config: Any, field_path: Sequence[str], value: Any) -> Any:
    if not field_path:
        return value
    name, *remaining_path = field_path
    if not dataclasses.is_dataclass(config) or not hasattr(config, name):
        raise ValueError(f"there is no setting {name!r}")
    updated = _replace_nested_field(getattr(config, name), remaining_path, value)
    return dataclasses.replace(config, **{name: updated})


if __name__ == "__main__":
    main()
