"""CLI entry point: run one operator on a directory of corpus tables and publish the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymill.llm import reports
from tallymill.session import build_session
from tallymill.sources.outputs import Output

REPORTS = (
    reports.toxicity_scores,
    reports.quality_verdicts,
    reports.near_duplicates,
    reports.repeated_words,
    reports.repeated_bytes,
    reports.benchmark_leaks,
    reports.secret_spans,
    reports.token_counts,
    reports.packing_plan,
    reports.shard_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and print its output path."""
    parser = argparse.ArgumentParser(prog="tallymill.llm")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument("tables", help="the folder of the corpus tables")
        subparser.add_argument(
            "output", help="the folder in which the report is published"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    output = Output(SparkSession.getActiveSession() or build_session(), args.output)
    with output.publish() as version:
        version.write(args.name, args.report(output.spark, args.tables))
    print(version.path(args.name))


if __name__ == "__main__":
    main()
