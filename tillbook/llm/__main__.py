"""Runs one corpus report over a folder of tables and writes its rows as Parquet."""

import argparse
from collections.abc import Sequence

from tillbook.llm import reports
from tillbook.runtime import clearing_scratch, get_cli_session

_REPORTS = (
    reports.license_summary,
    reports.token_round_trip,
    reports.nearest_vectors,
    reports.chat_examples,
    reports.secret_findings,
    reports.quality_verdicts,
    reports.packing_plan,
    reports.language_predictions,
    reports.near_duplicate_groups,
    reports.repeated_passages,
)

REPORTS = {report.__name__: report for report in _REPORTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser("tillbook.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--source", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the rows")
    args = parser.parse_args(argv)
    spark = get_cli_session()
    with clearing_scratch(spark):
        REPORTS[args.report](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
