"""Run a corpus report from the command line: ``python -m riskward.llm REPORT --data FOLDER --result FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from riskward.llm import queries
from riskward.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.source_mix,
        queries.benchmark_contamination,
        queries.document_fingerprints,
        queries.secret_spans,
        queries.near_duplicate_groups,
        queries.quality_decisions,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.predicted_languages,
        queries.source_divergence,
        queries.repeated_strings,
        queries.whitened_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    report_help = "\n".join(
        f"  {name}\n      {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="riskward.llm",
        epilog=f"reports:\n{report_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=REPORTS, metavar="REPORT")
    parser.add_argument(
        "--data", default=".", help="folder that holds the input tables as Parquet"
    )
    parser.add_argument(
        "--result",
        help="new folder for the report; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    report_df = REPORTS[args.report](build_session(), args.data)
    if args.result:
        report_df.write.parquet(args.result)
    else:
        report_df.show()


if __name__ == "__main__":
    main()
