"""The command line: each job on files or a folder, and any ready-made query on a data folder."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from bookfeed import plans
from bookfeed.jobs.bulk import run_bulk_convert, run_bulk_parse, run_bulk_sync
from bookfeed.jobs.closing import ClosedJournal, run_closing
from bookfeed.jobs.convert import run_convert
from bookfeed.jobs.journal import run_text_load
from bookfeed.jobs.parse import run_parse
from bookfeed.jobs.sync import append_scanned, run_sync
from bookfeed.jobs.text_sync import run_text_audit, run_text_sync
from bookfeed.layouts import BUILT_IN, DelimitedText, HtmlTable
from bookfeed.operators.consulting import ACCOUNT_PLACEHOLDER, Books
from bookfeed.session import create_session
from bookfeed.sinks.commits import ConcurrentLoadError
from bookfeed.sinks.contents import ContentStore
from bookfeed.sinks.journal_table import JournalTable
from bookfeed.sinks.monthly import MonthlyFolder
from bookfeed.sinks.run import BadInputError, Run
from bookfeed.sources.bulk_csv import (
    BulkFile,
    can_be_split,
    scan_bulk_csv,
    scan_bulk_export,
)
from bookfeed.sources.csv_files import scan_csv_files
from bookfeed.sources.exports import Exports, scan_exports
from bookfeed.sources.folders import read_named_files
from bookfeed.sources.journal_folder import uncovered_includes
from bookfeed.sources.journal_text import written_ids
from bookfeed.sources.scan import Scan
from bookfeed.sources.tables import empty_table
from bookfeed.storage import scratch_scope
from bookfeed.streaming.downloads import start_download_sync

# A command handler runs its job and yields the lines to print.
Action = Callable[[argparse.Namespace, Run], Iterator[str]]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`bookfeed.plans`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_input_files(
    args: argparse.Namespace, run: Run, table_name: str, **extra_columns: str
) -> DataFrame:
    return read_named_files(
        run.spark,
        args.files,
        table_name,
        book_id=args.book,
        acct=args.account,
        **extra_columns,
    )


def _read_exports(args: argparse.Namespace, run: Run) -> Exports:
    """Read the input files as exports of the given layout, or return empty exports if no layout was given."""
    empty_content_dfs = empty_table(run.spark, "sheet_cells"), empty_table(
        run.spark, "pdf_lines"
    )
    if args.layout is None:
        return Exports(empty_table(run.spark, "export_files"), *empty_content_dfs)
    return Exports(
        _read_input_files(args, run, "export_files", layout=args.layout),
        *empty_content_dfs,
    ).only(args.layout)


def _build_bulk_file(args: argparse.Namespace, run: Run) -> BulkFile:
    if len(args.files) > 1 or (args.layout and not can_be_split(BUILT_IN[args.layout])):
        raise BadInputError("--split takes one file, which is CSV in UTF-8 or Latin-1")
    return BulkFile(run.spark, args.files[0], args.book, args.account)


def _scan_inputs(args: argparse.Namespace, run: Run) -> Scan:
    if args.split:
        file = _build_bulk_file(args, run)
        return (
            scan_bulk_export(file, BUILT_IN[args.layout])
            if args.layout
            else scan_bulk_csv(file)
        )
    return (
        scan_exports(_read_exports(args, run))
        if args.layout
        else scan_csv_files(_read_input_files(args, run, "csv_files"))
    )


def _load_books(args: argparse.Namespace, run: Run) -> Books:
    if args.postings:
        return Books(run.spark.read.parquet(args.postings))
    if args.closed:
        return ClosedJournal(run.spark, args.closed).books()
    files = read_named_files(
        run.spark, args.journal, "journal_files", book_id=args.book
    )
    run.quarantine("journal_includes", uncovered_includes(files))
    return Books(run_text_load(files, run), written_ids(files))


def _parse(args: argparse.Namespace, run: Run) -> Iterator[str]:
    if args.split:
        run_bulk_parse(_build_bulk_file(args, run), BUILT_IN[args.layout], run)
    else:
        run_parse(_read_exports(args, run), run)
    for file in (
        MonthlyFolder(run.spark, run.out)
        .written_by(run.load)
        .orderBy("path")
        .toLocalIterator()
    ):
        overwrite_note = (
            ""
            if file.previous_records is None
            else f", in place of {file.previous_records}"
        )
        yield f"{run.out}/months/{file.path}: {file.records} records{overwrite_note}"


def _convert(args: argparse.Namespace, run: Run) -> Iterator[str]:
    if args.split:
        entries = run_bulk_convert(
            _build_bulk_file(args, run),
            _load_books(args, run),
            run,
            pattern=args.pattern,
        )
    else:
        entries = run_convert(
            _read_input_files(args, run, "csv_files"),
            _load_books(args, run),
            run,
            pattern=args.pattern,
        )
    yield f"{entries.count()} new entries in {run.out}/journal_text"


def _sync(args: argparse.Namespace, run: Run) -> Iterator[str]:
    if args.split:
        entries = run_bulk_sync(
            _build_bulk_file(args, run),
            BUILT_IN[args.layout],
            _load_books(args, run),
            run,
            args.pattern,
        )
    else:
        entries = run_sync(
            _read_exports(args, run), _load_books(args, run), run, pattern=args.pattern
        )
    yield f"{entries.count()} new entries in {run.out}/journal_text"


def _append(args: argparse.Namespace, run: Run) -> Iterator[str]:
    csv_files = (
        empty_table(run.spark, "csv_files")
        if args.layout
        else _read_input_files(args, run, "csv_files")
    )
    appended_df = run_text_sync(
        _read_exports(args, run), csv_files, args.books, run, args.pattern
    )
    for path, count in (
        appended_df.groupBy("path").count().orderBy("path").toLocalIterator()
    ):
        yield f"{args.books}/{path}: {count} new entries"


def _post(args: argparse.Namespace, run: Run) -> Iterator[str]:
    scan = _scan_inputs(args, run)
    journal = JournalTable.open(run.out, run.spark.read.parquet(args.postings))
    append_scanned(scan, journal, run, args.pattern)
    count = journal.read_load(run.load).count() if run.load in journal.loads() else 0
    yield f"{count} new postings in {journal.path}"


def _audit(args: argparse.Namespace, run: Run) -> Iterator[str]:
    for kind, count in sorted(
        run_text_audit(args.books, run).groupBy("kind").count().collect()
    ):
        yield f"{count} {kind} lines in {run.out}/audit"


def _watch(args: argparse.Namespace, run: Run) -> Iterator[str]:
    initial_postings = run.spark.read.parquet(args.postings)
    content_store = ContentStore(args.contents or f"{run.out}/contents")
    start_download_sync(
        args.folder, run.out, content_store, initial_postings, args.interval
    ).awaitTermination()
    yield f"{JournalTable.open(run.out, initial_postings).appended().count()} postings appended so far in {run.out}/journal"


def _close(args: argparse.Namespace, run: Run) -> Iterator[str]:
    closed_journal = run_closing(
        run.spark.read.parquet(args.postings), args.cutoff, run
    )
    yield f"{closed_journal.archive().count()} postings in {run.out}/archive"
    yield f"{closed_journal.live().count()} postings in {run.out}/live"


def _query(args: argparse.Namespace, run: Run) -> Iterator[str]:
    query = get_named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name, value in {"out": run.out, "strict": run.strict}.items()
        if name in query_params
    }
    yield f"{run.store(args.name, query(run.spark, args.folder, **options)).count()} rows in {run.out}/{args.name}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bookfeed", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--out", required=True, help="the output folder")
        subparser.add_argument(
            "-v",
            "--verbose",
            action="store_true",
            help="log each table as it is written",
        )
        subparser.set_defaults(action=action, layout=None, load=None, strict=False)
        return subparser

    parse = add_command(
        "parse", _parse, "split bank exports into monthly CSV files, and list those"
    )
    convert = add_command(
        "convert",
        _convert,
        "turn plain CSV files into the journal entries that are still missing",
    )
    sync = add_command(
        "sync",
        _sync,
        "turn bank exports into the journal entries that are still missing",
    )
    append = add_command(
        "append",
        _append,
        "add the entries that are still missing to a folder of text journals",
    )
    post = add_command(
        "post",
        _post,
        "add the entries that are still missing to a stored copy of a postings table",
    )
    audit = add_command(
        "audit",
        _audit,
        "list the ids in a folder of text journals, and the lines that a sync can't use",
    )
    watch = add_command(
        "watch", _watch, "book the downloads that are dropped into a folder"
    )
    close = add_command("close", _close, "archive old entries behind opening balances")
    query = add_command(
        "query", _query, "run a ready-made query on a data folder and store its result"
    )

    for subparser in (parse, convert, sync, append, post, audit, query):
        subparser.add_argument(
            "--load", help="the run's name; give that of a stopped run to finish it"
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of quarantining it",
        )
    layouts = BUILT_IN.exported_as(DelimitedText, HtmlTable).names
    for subparser in (parse, sync):
        help_text = "spreadsheets and PDFs are read from tables of their cells and lines, by the query command"
        subparser.add_argument("layout", choices=layouts, help=help_text)
    for subparser in (append, audit):
        subparser.add_argument(
            "books",
            help="the folder that holds each book's text files below book-<id>/",
        )
    for subparser in (post, watch, close):
        subparser.add_argument(
            "postings",
            help="the journal as a Parquet postings table, which is only read",
        )
    for subparser in (parse, convert, sync, append, post):
        subparser.add_argument(
            "account", help="the journal account that the files are statements of"
        )
        subparser.add_argument(
            "files", nargs="+", help="files or glob patterns, oldest first"
        )
        subparser.add_argument(
            "--book", type=int, default=1, help="the id of the book (default: 1)"
        )
    for subparser in (parse, convert, sync, post):
        subparser.add_argument(
            "--split",
            action="store_true",
            help="let many tasks share one very large CSV file",
        )
    for subparser in (convert, sync):
        journal_group = subparser.add_mutually_exclusive_group(required=True)
        journal_group.add_argument(
            "--journal",
            action="append",
            help="the book as a plain-text journal; may be repeated",
        )
        journal_group.add_argument(
            "--postings", help="a Parquet postings table that holds the book"
        )
        journal_group.add_argument(
            "--closed", help="the output folder of the close command"
        )
    for subparser in (convert, sync, append, post):
        help_text = f"take payee history from all accounts that match this in any case; {ACCOUNT_PLACEHOLDER} is the account itself"
        subparser.add_argument("--pattern", help=help_text)
    for subparser in (append, post):
        subparser.add_argument(
            "--layout",
            choices=layouts,
            help="the files are exports of this bank, not plain CSV files",
        )

    watch.add_argument(
        "folder",
        help="holds the files below book_id=<id>/acct=<account>/, exports also layout=<name>/",
    )
    watch.add_argument(
        "--interval",
        help='look again this often, such as "5 minutes" (default: stop when done)',
    )
    watch.add_argument(
        "--contents",
        help="the store of decoded spreadsheets and PDFs (default: OUT/contents)",
    )
    close.add_argument(
        "cutoff",
        type=date.fromisoformat,
        help="the first day that stays live, such as 2024-01-01",
    )
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    query.add_argument("folder", help="the folder with the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Quarantine counts are reported on stderr."""
    args = _build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("bookfeed").setLevel(logging.INFO)
    run = Run.start(
        SparkSession.getActiveSession() or create_session(),
        args.out,
        args.load,
        args.strict,
    )
    try:
        with scratch_scope(run.spark):
            for line in args.action(args, run):
                print(line)
    except (BadInputError, ConcurrentLoadError, FileNotFoundError) as error:
        print(f"bookfeed: {error}", file=sys.stderr)
        return 1
    for name, count in run.quarantined().items():
        print(
            f"bookfeed: {count} set aside in {run.out}/quarantine/{name}",
            file=sys.stderr,
        )
    return 0
