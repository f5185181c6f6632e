"""Run a warehouse job or report on a directory of tables."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date

from stockflow.jobs import JOBS, Job, get_job_summary
from stockflow.session import build_session

DIRECTORY_ARG_HELP = {
    "input_dir": "folder of <table>.parquet, or of stored tables",
    "output_dir": "folder of the stored tables; name it again to resume",
}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _add_job_arguments(subparser: ArgumentParser, job: Job) -> None:
    """Add directories as positional arguments and other parameters as options typed by their defaults."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.name in DIRECTORY_ARG_HELP:
            subparser.add_argument(
                parameter.name, help=DIRECTORY_ARG_HELP[parameter.name]
            )
            continue
        is_multi_valued = isinstance(parameter.default, tuple)
        defaults = parameter.default if is_multi_valued else [parameter.default]
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                date.fromisoformat
                if isinstance(defaults[0], date)
                else type(defaults[0])
            ),
            nargs="+" if is_multi_valued else None,
            default=parameter.default,
            help=f"default: {' '.join(map(str, defaults))}",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = get_job_summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_parse_setting,
            action="append",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    spark_conf = options.pop("conf")
    result = JOBS[job_name](
        build_session(f"stockflow {job_name}", dict(spark_conf or ())), **options
    )
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
