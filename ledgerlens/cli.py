"""The batch jobs on the command line."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from ledgerlens.functions.catalog import FEATURE_GROUPS
from ledgerlens.jobs.export_views import export_views
from ledgerlens.jobs.ingest import FileIntake
from ledgerlens.jobs.rescoring import RescoringRun
from ledgerlens.jobs.review import PeriodInputs, ReviewPeriod
from ledgerlens.jobs.scoring import ScoringRun
from ledgerlens.operators.ranking import build_preview
from ledgerlens.schema import LISTED_PAYEE, TO_BEFORE_MODES, InputError
from ledgerlens.session import build_session
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.file_tables import LEDGER_FILE

logger = logging.getLogger("ledgerlens")

_PATH_ARG_HELP = {
    "ledger": "the transfers: Parquet, headed CSV or table:<name>",
    "alerts": "the accounts already alerted",
    "roster": "the accounts to score, in the order that results are wanted in",
    "views": "the output folder of export-views, or a table of view rows or of view files",
    "ensemble": "a saved ensemble, such as the run_<timestamp> folder of a finished run",
    "files": "delivered transfer files: a folder for ingest, a table of them for close-period",
    "deliveries": "delivered transfers with record_id and delivery_day",
    "changes": "additions to and removals from both lists",
    "run-log": "the settings of runs made elsewhere",
    "run-scores": "the scores of those runs",
    "output": "the folder to write to",
}
_PERIOD_INPUTS = "ledger alerts roster deliveries files changes run-log run-scores"


def _export_views(spark: SparkSession, args: argparse.Namespace) -> None:
    export_views(
        spark, args.ledger, args.alerts, args.roster, args.output, args.to_before
    )


def _build_scoring_settings(args: argparse.Namespace) -> ScoringSettings:
    options = {
        field.name: getattr(args, field.name, None) for field in fields(ScoringSettings)
    }
    return ScoringSettings(
        **{name: value for name, value in options.items() if value is not None}
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    run = ScoringRun(spark, args.output, _build_scoring_settings(args), args.timestamp)
    if "views" in args:
        result = run.from_views(args.views, args.roster, args.member_budget)
    else:
        result = run.from_ledger(
            args.ledger, args.alerts, args.roster, args.member_budget
        )
    if result is None:
        logger.info("paused; continue with --timestamp %s", run.timestamp)
    else:
        build_preview(
            result.lines.select("line_no", "acct", "probability", "label"), "line_no"
        ).show()


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    run = RescoringRun(spark, args.ensemble, args.output, args.top_n)
    if "views" in args:
        run.from_views(args.views, args.roster)
    else:
        run.from_ledger(args.ledger, args.roster)


def _close_period(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = PeriodInputs(
        *(getattr(args, field.name) for field in fields(PeriodInputs))
    )
    review_df = ReviewPeriod(
        spark, args.output, _build_scoring_settings(args), args.timestamp
    ).close(inputs)
    review_df.filter("newly_flagged").orderBy("roster_position").show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    FileIntake(spark, args.output, LEDGER_FILE).load_folder(args.files)


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by-flag", action="store_true", help="separate features per relation"
    )
    parser.add_argument("--feature-groups", nargs="+", choices=list(FEATURE_GROUPS))
    parser.add_argument("--unpad-channel", action=argparse.BooleanOptionalAction)
    for field in fields(ScoringSettings):
        if field.type is int:
            option = f"--{field.name.replace('_', '-')}"
            parser.add_argument(option, type=int, help=f"default {field.default}")
    parser.add_argument(
        "--timestamp", help="names the run; repeat it to resume a stopped one"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job, input_args, help_text in (
        (
            "export-views",
            _export_views,
            "ledger alerts roster",
            "export both relation views",
        ),
        (
            "score",
            _score,
            "ledger alerts roster",
            "train and score, straight from the ledger",
        ),
        ("score-views", _score, "views roster", "train and score, from relation views"),
        ("rescore", _rescore, "ensemble ledger roster", "score with a saved ensemble"),
        (
            "rescore-views",
            _rescore,
            "ensemble views roster",
            "the same from relation views",
        ),
        (
            "close-period",
            _close_period,
            _PERIOD_INPUTS,
            "take in a period's changes and retrain",
        ),
        ("ingest", _ingest, "files", "load transfer files into <output>/records"),
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for path_arg in (*input_args.split(), "output"):
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if "alerts" in input_args:
            subparser.add_argument(
                "--to-before", choices=TO_BEFORE_MODES, default=LISTED_PAYEE
            )
        if job in (_score, _close_period):
            _add_scoring_options(subparser)
        if job is _score:
            subparser.add_argument(
                "--member-budget", type=int, help="pause after so many members"
            )
        if job is _rescore:
            subparser.add_argument(
                "--top-n", type=int, help="by default that of the ensemble"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except InputError as error:
        logger.error("%s", error)
        return 1
    return 0
