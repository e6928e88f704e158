"""Run the jobs and queries from a shell or from spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import candidate_lists, needs_requests, refresh, sheets, write_back
from matchflow.layouts import DEFAULT_LAYOUT
from matchflow.options import RunOptions
from matchflow.queries import named_queries
from matchflow.session import start_session
from matchflow.sources.pages import read_page_files
from matchflow.sources.tables import Records, read_records, read_table
from matchflow.sql_views import register_snapshot_views
from matchflow.streaming.records import ingest_page_files


class Commands:
    """The commands that write to an output folder. Each returns the folder that it published."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def send_candidate_lists(self) -> str:
        """mail each facility in need its candidates"""
        return candidate_lists.send_candidate_lists(
            self._records(), *self._mailing()
        ).folder

    def refresh_and_send_lists(self) -> str:
        """load the fetched pages, then mail the candidate lists"""
        inputs = self._records(), self._table("record_pages"), *self._mailing()
        return candidate_lists.refresh_and_send_lists(
            *inputs, finished_only=self.args.finished_only
        ).folder

    def send_needs_requests(self) -> str:
        """remind approved facilities to report their needs"""
        return needs_requests.send_needs_requests(
            self._table("facilities"), *self._mailing()
        ).folder

    def catch_up(self) -> str:
        """backfill the weekday candidate mailings between two dates"""
        settings, out_dir, options = self._mailing()
        runs = candidate_lists.catch_up(
            self._records(), settings, out_dir, self.args.first, self.args.last, options
        )
        return "\n".join(run.folder for run in runs.values())

    def generate_candidate_sheets(self) -> str:
        """write the reports without sending or recording anything"""
        layout = getattr(self.args, "layout", DEFAULT_LAYOUT)
        return candidate_lists.generate_candidate_sheets(
            self._records(), self.args.out, layout
        )

    def write_store_requests(self) -> str:
        """write the requests that tell the record store of a run"""
        return candidate_lists.write_store_requests(
            self._records(), self.args.out, self._options()
        )

    def confirm_store_requests(self) -> str:
        """record which of a run's requests the record store has applied"""
        receipts = self.spark.read.parquet(self.args.receipts)
        return write_back.confirm_store_requests(
            receipts, self.args.out, self._options()
        )

    def ingest_page_files(self) -> str:
        """stream the <table>/<page number>.json that have landed in --data into a snapshot"""
        return ingest_page_files(
            self.spark, self.args.page_files or self.args.data, self.args.out
        ).folder

    def generate_database(self) -> str:
        """build a snapshot of JSON documents from the fetched pages"""
        return refresh.generate_database(
            self._table("record_pages"), self.args.out, self.args.finished_only
        )

    def refresh_tables(self) -> str:
        """upsert the fetched pages into the five stored tables"""
        pages = self._table("record_pages")
        return refresh.refresh_tables(
            self._records(),
            pages,
            self.args.out,
            self.args.finished_only,
            self.args.buckets,
        )

    def patch_flags(self) -> str:
        """apply the pending suppression-flag updates, also to the next mailing in --out"""
        return refresh.patch_facilities(
            self._table("facilities"), self._table("flag_updates"), self.args.out
        )

    def merge_duplicate_signups(self) -> str:
        """keep one record per person, in a new version of the stored tables"""
        return refresh.merge_duplicate_signups(self._records()._asdict(), self.args.out)

    def update_sheets(self) -> str:
        """export four tables as flat CSV sheets"""
        return sheets.update_sheets(self._table("record_pages"), self.args.out)

    def _table(self, name: str) -> DataFrame:
        if self.args.refreshed and name in Records._fields:
            return getattr(self._records(), name)
        if self.args.page_files and name == "record_pages":
            return read_page_files(self.spark, self.args.page_files)
        return read_table(self.spark, self.args.data, name)

    def _records(self) -> Records:
        if self.args.refreshed:
            return refresh.read_latest_records(self.spark, self.args.out)
        return read_records(self.spark, self.args.data)

    def _mailing(self) -> tuple[DataFrame, str, RunOptions]:
        return self._table("app_settings"), self.args.out, self._options()

    def _options(self) -> RunOptions:
        overrides = {
            name: value
            for name, value in vars(self.args).items()
            if name in RunOptions.__dataclass_fields__
        }
        return RunOptions(**overrides)


_LIST_MAILING_COMMANDS = ["send-candidate-lists", "refresh-and-send-lists", "catch-up"]
_RUN_COMMANDS = [
    *_LIST_MAILING_COMMANDS,
    "send-needs-requests",
    "write-store-requests",
    "confirm-store-requests",
]
_REPORT_COMMANDS = [*_LIST_MAILING_COMMANDS, "generate-candidate-sheets"]
_LOAD_COMMANDS = ["refresh-and-send-lists", "generate-database", "refresh-tables"]
_TABLE_COMMANDS = [
    *_LOAD_COMMANDS,
    "ingest-page-files",
    "patch-flags",
    "merge-duplicate-signups",
    "update-sheets",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(args.master)
    if "job" in args:
        print(args.job(Commands(spark, args)))
        return
    if "statement" in args:
        register_snapshot_views(spark, args.data)
        result = spark.sql(args.statement, dict(args.parameters))
    else:
        result = named_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_subcommand(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of the <table>.parquet inputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        return subparser

    for name in dict.fromkeys(_RUN_COMMANDS + _REPORT_COMMANDS + _TABLE_COMMANDS):
        job = getattr(Commands, name.replace("-", "_"))
        subparser = add_subcommand(name, job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out",
            required=True,
            help="the output folder, which also holds earlier runs",
        )
        subparser.add_argument(
            "--refreshed",
            action="store_true",
            help="use the five tables last refreshed into --out",
        )
        subparser.add_argument(
            "--page-files",
            help="a folder of <table>/<page number>.json to use for record_pages",
        )
        if name in _RUN_COMMANDS:
            _add_run_options(subparser)
        if name in _REPORT_COMMANDS:
            subparser.add_argument(
                "--column",
                nargs=2,
                action="append",
                dest="layout",
                default=argparse.SUPPRESS,
                metavar=("FIELD", "LABEL"),
                help="a column of the reports, once for each in order (default: the 29 usual ones)",
            )
        if name in _LOAD_COMMANDS:
            subparser.add_argument(
                "--finished-only",
                action="store_true",
                help="leave out fetches that were cut short",
            )
        if name == "refresh-tables":
            subparser.add_argument(
                "--buckets",
                type=int,
                help="store the tables in so many buckets from now on",
            )
        if name == "confirm-store-requests":
            receipt_columns = "facility_id, request_no, applied_at and record_id"
            subparser.add_argument(
                "--receipts",
                required=True,
                help=f"a Parquet table of {receipt_columns}",
            )
        if name == "catch-up":
            subparser.add_argument("--first", type=date.fromisoformat, required=True)
            subparser.add_argument("--last", type=date.fromisoformat, required=True)

    query_parser = add_subcommand("query", "run a named query")
    query_parser.add_argument("name", choices=sorted(named_queries()), metavar="name")
    in_need_parser = add_subcommand(
        "list-facilities-in-need", "list the facilities whose latest request is unmet"
    )
    in_need_parser.set_defaults(name="list_facilities_in_need")
    sql_parser = add_subcommand(
        "sql",
        "run SQL on the five tables in --data, with the function facility_candidates(id)",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        dest="parameters",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set :NAME",
    )
    for subparser in (query_parser, in_need_parser, sql_parser):
        subparser.add_argument(
            "--out",
            help="write the whole result here as Parquet instead of previewing it",
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="the number of rows to preview"
        )
    return parser


def _add_run_options(subparser: argparse.ArgumentParser) -> None:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=int(text))

    options = subparser.add_argument_group(
        "run options", argument_default=argparse.SUPPRESS
    )
    options.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the run's time with its zone (default: now); give the same time again to restart a run",
    )
    options.add_argument(
        "--dry-run", action="store_true", help="write reports and outcomes only"
    )
    options.add_argument(
        "--failed-only",
        action="store_true",
        help="retry the facilities that failed in the last run",
    )
    options.add_argument(
        "--zone", help="the zone of the dates in messages and file names"
    )
    options.add_argument(
        "--key-prefix", help="the first part of the reports' storage keys"
    )
    options.add_argument(
        "--download-base", help="the URL under which those keys are served"
    )
    options.add_argument(
        "--link-lifetime",
        type=seconds,
        help="how many seconds download links should last",
    )
    options.add_argument(
        "--redirect-to", help="send every message to this address instead"
    )
    options.add_argument(
        "--reply-to", help="the reply address, if it is not the sender's"
    )
