"""Run a built-in job and save its result. Pass no arguments to list the jobs, or only a job name to show its help."""

import argparse
import ast
import datetime as dt
import inspect
from collections.abc import Sequence

from shelfmark.plans import Job, find_jobs
from shelfmark.session import build_session
from shelfmark.sinks.tables import Output


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters mapped to their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_value(text: str, default: object) -> object:
    """Parse text as the default's type for strings, dates and datetimes, otherwise as a Python literal if valid."""
    if isinstance(default, dt.date):
        return type(default).fromisoformat(text)
    try:
        return text if isinstance(default, str) else ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _build_job_arguments(
    job: Job, overrides: Sequence[str], output_dir: str
) -> dict[str, object]:
    defaults = _get_job_defaults(job)
    arguments = {"today": dt.date.today(), "output_dir": output_dir}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; its settings are {list(defaults)}"
            )
        arguments[name] = _parse_value(raw_value, defaults[name])
    return {
        name: value
        for name, value in arguments.items()
        if name in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and write its result to the results/JOB table in the output directory."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder of the catalog's tables",
    )
    parser.add_argument(
        "output_dir",
        nargs="?",
        metavar="OUTPUT_DIR",
        help="the folder for all that the job writes",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    options = parser.parse_args(argv)
    if options.job is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[options.job]
    if options.data_dir is None:
        print(
            inspect.getdoc(job),
            *(
                f"  --set {name}={value}"
                for name, value in _get_job_defaults(job).items()
            ),
            sep="\n",
        )
        return
    if options.output_dir is None:
        parser.error("a job needs DATA_DIR and OUTPUT_DIR")
    try:
        arguments = _build_job_arguments(job, options.set, options.output_dir)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    table = Output(spark, options.output_dir).table(f"results/{options.job}")
    result = table.write(job(spark, options.data_dir, **arguments))
    print(f"{result.count()} rows in {table.path}")


if __name__ == "__main__":
    main()
