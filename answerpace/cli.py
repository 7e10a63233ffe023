"""Command-line interface. A failed job raises, so the process exits with a non-zero status."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from answerpace.analytics.acceptances import acceptance_times
from answerpace.learning import acceptance, answer_delay, routing, segments
from answerpace.maintenance import monthly_totals
from answerpace.maintenance.live_report import IncrementalReport
from answerpace.maintenance.merged_posts import MergedPosts
from answerpace.maintenance.profile_history import ProfileHistory
from answerpace.operators.cleaning import tagged_union
from answerpace.operators.pairs import MIN_DELAY_MINUTES, accepted_pairs
from answerpace.operators.responders import MIN_ANSWERS
from answerpace.operators.threads import sample_threads
from answerpace.plans import dump_report, exchange, report, report_sql
from answerpace.quality.dump_audits import audit_lines
from answerpace.quality.repairs import store_by_date_status
from answerpace.registry import AREAS, all_queries, area_queries
from answerpace.schemas import POST_CHANGES, POSTS, USER_CHANGES, USERS
from answerpace.session import build_session
from answerpace.sources.catalog import scan_with_schema
from answerpace.sources.dumps import write_posts_dump
from answerpace.sources.files import validate_output_paths, stage_compressed
from answerpace.sources.text import scan_numbered_lines
from answerpace.streaming.alerts import UnansweredAlerts
from answerpace.streaming.change_feeds import ChangeWindows, LatestProfiles
from answerpace.streaming.ingest import DumpIngest
from answerpace.streaming.landing import watch_dump, watch_table
from answerpace.streaming.pairs import LiveResponders, PairFeed
from answerpace.streaming.sessions import AnswerSessions

Arguments = argparse.Namespace

# Streaming job name -> (job class, source table expected in the landing directory).
_STREAMS = {
    "ingest": (DumpIngest, "posts_dump"),
    "pairs": (PairFeed, "posts"),
    "responders": (LiveResponders, "posts"),
    "alerts": (UnansweredAlerts, "posts"),
    "sessions": (AnswerSessions, "posts"),
    "profiles": (LatestProfiles, "user_changes"),
    "change-windows": (ChangeWindows, "post_changes"),
}

# Model name -> (training function, scoring function).
_MODELS = {
    "delay": (answer_delay.predict_answer_delay, answer_delay.score_questions),
    "acceptance": (acceptance.predict_accepted_answer, acceptance.score_answers),
    "routing": (routing.recommend_responders, routing.route_new_questions),
    "segments": (segments.responder_segments, segments.assign_segments),
}

_ARGUMENTS = {
    "--posts": {"default": "posts", "help": "catalog table of posts"},
    "--users": {"default": "users", "help": "catalog table of users"},
    "--min-delay-minutes": {
        "type": float,
        "default": MIN_DELAY_MINUTES,
        "help": "delay floor",
    },
    "--min-answers": {
        "type": int,
        "default": MIN_ANSWERS,
        "help": "answers needed to be listed",
    },
    "--many-files": {
        "action": "store_true",
        "help": "write ordered part files in parallel",
    },
    "--rows": {"type": int, "default": report.PREVIEW_ROWS, "help": "rows to print"},
    "--month": {
        "type": datetime.date.fromisoformat,
        "help": "any day of the month to refresh",
    },
    "--fraction": {
        "type": float,
        "default": 0.1,
        "help": "share of the threads to keep",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed keeps the same threads",
    },
    "--interval": {
        "help": "keep running with this trigger interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "most files to read in one batch"},
    "--state-partitions": {
        "type": int,
        "help": "parallelism of the state; fixed at first start",
    },
    "--save": {"help": "new Parquet folder for the whole result"},
    "table": {"help": "catalog table to create"},
    "posts_dump": {"help": "text file or folder"},
    "users_dump": {"help": "text file or folder"},
    "database": {"help": "existing catalog database"},
    "output": {"help": "folder to write; earlier output is replaced"},
    "delays": {"help": "folder of SequenceFiles with one record per accepted answer"},
    "summaries": {"help": "new folder for SequenceFiles with one record per user"},
    "changes": {"help": "Parquet file or folder with one batch of changes"},
    "home": {"help": "folder in which the job keeps its tables"},
    "job": {"choices": list(_STREAMS)},
    "model": {"choices": list(_MODELS)},
    "landing": {"help": "folder in which input files arrive"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "data_dir": {"help": "folder with the tables as <table>.parquet"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, using the active Spark session or creating a new one."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("answerpace").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"answerpace {args.command}"),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="answerpace")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    table_args = ("--posts", "--users")
    dump_args = ("posts_dump", "users_dump")
    threshold_args = ("--min-delay-minutes", "--min-answers")
    streaming_args = ("--interval", "--files-per-batch", "--state-partitions")
    add_command("report", _report, "table", *table_args, *threshold_args)
    add_command("report-sql", _report_sql, *table_args, *threshold_args, "--rows")
    add_command("report-tsv", _report_tsv, "output", *table_args, "--many-files")
    add_command(
        "dump-report",
        _dump_report,
        *dump_args,
        "output",
        *threshold_args,
        "--many-files",
    )
    add_command(
        "stage-delays", _stage_delays, "posts_dump", "output", "--min-delay-minutes"
    )
    add_command("send-delays", _send_delays, "delays", "--posts")
    add_command(
        "summarize-delays",
        _summarize_delays,
        "delays",
        "summaries",
        "--users",
        "--min-answers",
    )
    add_command("export-posts", _export_posts, "output", "--posts")
    add_command("load-dumps", _load_dumps, *dump_args, "database", "output")
    add_command("audit-dumps", _audit_dumps, *dump_args, "output")
    add_command("split-dates", _split_dates, "output", "--posts")
    add_command("stage-pairs", _stage_pairs, "output", "--posts")
    add_command("sample", _sample, "output", "--posts", "--fraction", "--seed")
    add_command("acceptances", _acceptances, "changes", "output", "--posts")
    add_command("merge-posts", _merge_posts, "changes", "home", "--posts")
    add_command("update-report", _update_report, "changes", "home", *table_args)
    add_command("merge-profiles", _merge_profiles, "changes", "home")
    add_command("monthly-totals", _monthly_totals, "home", "--posts", "--month")
    add_command("stream", _stream, "job", "landing", "home", "--users", *streaming_args)
    add_command("train", _train, "model", "home", "--posts")
    add_command("score", _score, "model", "home", "output", "--posts")
    add_command("query", _query, "name", "data_dir", "--save", "--rows")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _report(spark: SparkSession, args: Arguments) -> None:
    """Save the report as a new catalog table and print its first rows."""
    report.publish_report(
        spark,
        args.table,
        args.posts,
        args.users,
        args.min_delay_minutes,
        args.min_answers,
    )


def _report_sql(spark: SparkSession, args: Arguments) -> None:
    """Run the report as one SQL statement and print its first rows."""
    report_sql.fast_responders_sql(
        spark, args.posts, args.users, args.min_delay_minutes, args.min_answers
    ).show(args.rows)


def _report_tsv(spark: SparkSession, args: Arguments) -> None:
    """Build the report from catalog tables and write it as sorted TSV."""
    posts = scan_with_schema(spark, args.posts, POSTS)
    users = scan_with_schema(spark, args.users, USERS)
    report.publish_report_tsv(
        posts, users, args.output, single_file=not args.many_files
    )


def _dump_report(spark: SparkSession, args: Arguments) -> None:
    """Build the TSV report from XML dumps, at millisecond precision."""
    dump_report.fast_responders_from_xml(
        spark,
        args.posts_dump,
        args.users_dump,
        args.output,
        args.min_delay_minutes,
        args.min_answers,
        single_file=not args.many_files,
    )


def _stage_delays(spark: SparkSession, args: Arguments) -> None:
    """Extract each accepted answer's author and delay from a dump into SequenceFiles."""
    dump_report.stage_answer_delays(
        spark, args.posts_dump, args.output, args.min_delay_minutes
    )


def _send_delays(spark: SparkSession, args: Arguments) -> None:
    """Write each accepted answer's author and delay to a new directory of SequenceFiles."""
    exchange.send_delays(scan_with_schema(spark, args.posts, POSTS), args.delays)


def _summarize_delays(spark: SparkSession, args: Arguments) -> None:
    """Aggregate delay SequenceFiles from any job into SequenceFiles of per-user summaries."""
    users = scan_with_schema(spark, args.users, USERS)
    exchange.summarize_delays(users, args.delays, args.summaries, args.min_answers)


def _export_posts(spark: SparkSession, args: Arguments) -> None:
    """Export the posts catalog table as an XML dump."""
    write_posts_dump(scan_with_schema(spark, args.posts, POSTS), args.output)


def _load_dumps(spark: SparkSession, args: Arguments) -> None:
    """Decode XML dumps and load them as the posts and users tables of a database."""
    dump_report.load_dumps(
        spark, args.posts_dump, args.users_dump, args.database, args.output
    )


def _audit_dumps(spark: SparkSession, args: Arguments) -> None:
    """Print the line counts of XML dumps by validation result, and save the invalid lines."""
    paths = {"posts": args.posts_dump, "users": args.users_dump}
    validate_output_paths(spark, list(paths.values()), [args.output])
    dumps = {name: scan_numbered_lines(spark, path) for name, path in paths.items()}
    summary = audit_lines(tagged_union(dumps, "dump_name"), args.output)
    summary.orderBy("dump_name", "verdict").show()


def _split_dates(spark: SparkSession, args: Arguments) -> None:
    """Write posts with a usable creation date and rejected posts to separate tables."""
    store_by_date_status(scan_with_schema(spark, args.posts, POSTS), args.output)


def _stage_pairs(spark: SparkSession, args: Arguments) -> None:
    """Write every question with its accepted answer and the delay between them."""
    stage_compressed(
        accepted_pairs(scan_with_schema(spark, args.posts, POSTS)), args.output
    )


def _sample(spark: SparkSession, args: Arguments) -> None:
    """Write a deterministic sample of complete threads."""
    posts = scan_with_schema(spark, args.posts, POSTS)
    stage_compressed(sample_threads(posts, args.fraction, args.seed), args.output)


def _acceptances(spark: SparkSession, args: Arguments) -> None:
    """Write each answer's acceptance time, derived from the full post change log."""
    validate_output_paths(spark, [args.changes], [args.output])
    changes = spark.read.schema(POST_CHANGES).parquet(args.changes)
    stage_compressed(
        acceptance_times(scan_with_schema(spark, args.posts, POSTS), changes),
        args.output,
    )


def _merge_posts(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of post changes into a stored copy of the posts."""
    merged_posts = MergedPosts(spark, args.home)
    merged_posts.create(scan_with_schema(spark, args.posts, POSTS))
    merged_posts.merge(spark.read.schema(POST_CHANGES).parquet(args.changes))


def _update_report(spark: SparkSession, args: Arguments) -> None:
    """Apply a batch of post changes to a stored report."""
    incremental_report = IncrementalReport(
        spark, args.home, scan_with_schema(spark, args.users, USERS)
    )
    incremental_report.create(scan_with_schema(spark, args.posts, POSTS))
    incremental_report.apply(spark.read.schema(POST_CHANGES).parquet(args.changes))


def _merge_profiles(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of profile changes into the profile history."""
    ProfileHistory(spark, args.home).merge(
        spark.read.schema(USER_CHANGES).parquet(args.changes)
    )


def _monthly_totals(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the monthly totals per responder, or refresh a single month."""
    posts = scan_with_schema(spark, args.posts, POSTS)
    if args.month:
        monthly_totals.refresh_month(posts, args.home, args.month)
    else:
        monthly_totals.write_monthly_totals(posts, args.home)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over a landing directory, resuming from its last checkpoint."""
    job_class, table = _STREAMS[args.job]
    static_tables = (
        [scan_with_schema(spark, args.users, USERS)]
        if job_class is LiveResponders
        else []
    )
    if job_class is DumpIngest:
        source = watch_dump(spark, args.landing, args.files_per_batch)
    else:
        source = watch_table(spark, args.landing, table, args.files_per_batch)
    job = job_class(spark, args.home, *static_tables)
    job.start(source, args.state_partitions, args.interval).awaitTermination()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model and save it to the model directory."""
    train, _ = _MODELS[args.model]
    train(scan_with_schema(spark, args.posts, POSTS), args.home)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score posts with a saved model and write the result."""
    _, score = _MODELS[args.model]
    validate_output_paths(spark, [args.home], [args.output])
    stage_compressed(
        score(scan_with_schema(spark, args.posts, POSTS), args.home), args.output
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a registered query against a data directory, and print or save the result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)


def _print_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in area_queries(area).items():
            print(f"  {name:<30}{query.__doc__.splitlines()[0]}")
