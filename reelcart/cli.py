"""Command-line interface. Exits with code 2 on invalid arguments and 1 if a job fails."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelcart import storage
from reelcart.frames import photos
from reelcart.frames.background import KEEP_MASKED, MaskRule, Remover
from reelcart.frames.codecs import CODECS
from reelcart.frames.models import choose_model
from reelcart.plans.catalog import JOBS
from reelcart.ratings import reports, strict, summaries
from reelcart.ratings.deliveries import LatestRatings, MovieTotals
from reelcart.session import build_session
from reelcart.shop import exports
from reelcart.shop.sales import REVENUE_YEAR
from reelcart.sinks.results import write_table
from reelcart.sources.csv import parse_csv_files
from reelcart.sources.images import read_binary_files
from reelcart.sources.streams import SOCKET_PREFIX, read_line_stream
from reelcart.sources.tables import SCHEMAS
from reelcart.sources.text import read_lines
from reelcart.streaming import frames as frame_streams
from reelcart.streaming.runner import Destination

logger = logging.getLogger("reelcart")

Job = Callable[..., DataFrame]
Handler = Callable[[SparkSession, Namespace], None]
AddCommand = Callable[[str, str, Handler], ArgumentParser]

_REPORTS = {
    "movie-report": (reports.movie_report, ["movies"]),
    "genre-report": (reports.genre_report, ["movies"]),
    "gender-report": (reports.gender_report, ["movies", "users"]),
    "age-report": (reports.age_report, ["movies", "users"]),
}


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Run a command and return its exit code. ``parser`` defaults to :func:`build_parser`."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.handler(build_session(f"reelcart {args.command}", args.master), args)
    except Exception as error:
        logger.error("%s failed: %s", args.command, error, exc_info=args.traceback)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = _common_parser("reelcart", "Analyse ratings, orders and frames.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, summary: str, handler: Handler) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(handler=handler)
        return command

    run_parser = add_command(
        "run", "Run a job over a data folder; 'run --help' lists them.", _run_job
    )
    _add_jobs(run_parser, JOBS.values())
    _add_rating_commands(add_command)
    _add_shop_commands(add_command)
    _add_image_commands(add_command)
    return parser


def build_job_parser(
    prog: str, description: str, jobs: Iterable[Job]
) -> ArgumentParser:
    """Build a parser that exposes custom ``jobs`` with the same interface as ``run``."""
    parser = _common_parser(prog, description)
    parser.set_defaults(command="run", handler=_run_job)
    _add_jobs(parser, jobs)
    return parser


def _common_parser(prog: str, description: str) -> ArgumentParser:
    parser = ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where a job failed"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_jobs(parser: ArgumentParser, jobs: Iterable[Job]) -> None:
    """Add a subcommand for each job, with a flag for each of its optional parameters."""
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in jobs:
        help_kwargs = {
            "help": _get_docstring_summary(job),
            "description": inspect.getdoc(job),
        }
        command = subparsers.add_parser(job.__name__, **help_kwargs)
        command.set_defaults(function=job)
        command.add_argument("data_dir")
        command.add_argument("output_dir")
        command.add_argument(
            "--save", action="store_true", help="always write the returned rows"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in ("spark", "data_dir", "output_dir"):
                continue
            default = parameter.default
            if isinstance(default, bool):
                arg_kwargs = {"action": "store_true"}
            elif isinstance(default, tuple):
                arg_kwargs = {"type": type(default[0]), "nargs": len(default)}
            else:
                arg_kwargs = {"type": str if default is None else type(default)}
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, default=default, help="default: %(default)s", **arg_kwargs
            )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = args.function
    parameters = list(inspect.signature(job).parameters)
    result_df = job(spark, **{name: getattr(args, name) for name in parameters[1:]})
    if args.save or "output_dir" not in parameters:
        result_df = write_table(result_df, args.output_dir, f"{args.job}_result")
    result_df.show(truncate=60)


def _add_rating_commands(add_command: AddCommand) -> None:
    def add_text_job(
        name: str, summary: str, handler: Handler, lookups: Sequence[str]
    ) -> None:
        command = add_command(name, summary, handler)
        command.add_argument("ratings", nargs="+", help="rating files or folders")
        command.add_argument("output_dir")
        for lookup in lookups:
            command.add_argument(
                f"--{lookup}", nargs="+", required=True, metavar="PATH"
            )

    for name, (report, lookups) in _REPORTS.items():
        add_text_job(
            name,
            _get_docstring_summary(report),
            partial(_write_report, report, lookups),
            lookups,
        )
    lookups = ["movies", "users", "occupations"]
    analysis_handler = partial(_write_report, summaries.run_analysis, lookups)
    add_text_job(
        "rating-analysis",
        "Write all seven rating summaries.",
        analysis_handler,
        lookups,
    )
    add_text_job(
        "load-ratings", "Load each comma rating file all or nothing.", _load_ratings, []
    )
    add_text_job(
        "merge-rating-files", "Add new files to stored movie totals.", _merge_files, []
    )

    upsert_parser = add_command(
        "upsert-ratings", "Upsert a delivery into the latest ratings.", _upsert_ratings
    )
    upsert_parser.add_argument("delivery", help="a Parquet file or folder of ratings")
    upsert_parser.add_argument("output_dir")
    upsert_parser.add_argument(
        "--delivery-id", help="what identifies the delivery; default: its path"
    )


def _write_report(
    report: Callable[..., DataFrame],
    lookups: Sequence[str],
    spark: SparkSession,
    args: Namespace,
) -> None:
    inputs = [read_lines(spark, getattr(args, name)) for name in ["ratings", *lookups]]
    report(*inputs, args.output_dir)


def _load_ratings(spark: SparkSession, args: Namespace) -> None:
    strict.load_accepted_files(
        read_lines(spark, args.ratings), args.output_dir
    ).raise_if_rejected()


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    totals = MovieTotals(spark, storage.join_path(args.output_dir, "movie_totals"))
    totals.merge(read_lines(spark, args.ratings))
    totals.read().show()


def _upsert_ratings(spark: SparkSession, args: Namespace) -> None:
    delivery_id = args.delivery_id or storage.qualify_path(spark, args.delivery)
    table = LatestRatings(spark, storage.join_path(args.output_dir, "latest_ratings"))
    if not table.upsert(
        spark.read.schema(SCHEMAS["ratings"]).parquet(args.delivery), delivery_id
    ):
        logger.info("%s was applied before", delivery_id)


def _add_shop_commands(add_command: AddCommand) -> None:
    command = add_command(
        "shop-analysis", "Answer ten business questions from CSV.", _shop_analysis
    )
    command.add_argument(
        "csv_dir", help=f"holds the folders {', '.join(exports.EXPORTS)}"
    )
    command.add_argument("output_dir")
    command.add_argument(
        "--year", type=int, default=REVENUE_YEAR, help="the year of the revenue"
    )
    command.add_argument(
        "--text-ids", action="store_true", help="ids are text, not numbers"
    )
    for folder in exports.EXPORTS:
        flag = "--" + folder.removesuffix("_csv")
        command.add_argument(
            flag, dest=folder, default=folder, help="other name inside csv_dir"
        )


def _shop_analysis(spark: SparkSession, args: Namespace) -> None:
    raw_tables = {
        folder: parse_csv_files(
            spark, storage.join_path(args.csv_dir, getattr(args, folder))
        )
        for folder in exports.EXPORTS
    }
    shop = exports.load_shop(raw_tables, args.output_dir, text_ids=args.text_ids)
    exports.run_analysis(shop, args.output_dir, args.year).show(truncate=False)


def _add_image_commands(add_command: AddCommand) -> None:
    encode_parser = add_command(
        "photo-messages",
        "Write a folder of photos as camera messages.",
        _photo_messages,
    )
    batch_parser = add_command(
        "photo-backgrounds", "Remove the backgrounds of photos.", _photo_backgrounds
    )
    stream_parser = add_command(
        "stream-backgrounds", "Remove the backgrounds of a stream.", _stream_backgrounds
    )
    convert_parser = add_command(
        "photo-jpegs", "Convert photos to upright JPEG payloads.", _photo_jpegs
    )
    for command in (encode_parser, batch_parser, convert_parser):
        command.add_argument("photo_dir", help="a folder tree of JPEG and PNG files")
    stream_parser.add_argument(
        "source", help="a text folder, a .parquet table or socket://host:port"
    )
    stream_parser.add_argument("--checkpoint", help="default: inside the output folder")
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often: '5 seconds'"
    )
    for command in (encode_parser, batch_parser, convert_parser, stream_parser):
        command.add_argument("output_dir")
    for command in (batch_parser, stream_parser):
        command.add_argument(
            "--model", help="a .json, .onnx or .tflite file; default: brightness"
        )
        command.add_argument(
            "--reach", type=int, help="rows that the model sees around a pixel"
        )
        command.add_argument("--codec", choices=CODECS, default="builtin")
        command.add_argument("--threshold", type=float, default=KEEP_MASKED.threshold)
        command.add_argument(
            "--keep", choices=("above", "below"), default=KEEP_MASKED.keep
        )
        command.add_argument("--colour", type=int, nargs=3, default=KEEP_MASKED.colour)


def _build_remover(spark: SparkSession, args: Namespace) -> Remover:
    rule = MaskRule(args.threshold, args.keep, tuple(args.colour))
    return Remover(
        choose_model(spark, args.model, args.reach), CODECS[args.codec], rule
    )


def _photo_messages(spark: SparkSession, args: Namespace) -> None:
    photos.write_messages(read_binary_files(spark, args.photo_dir), args.output_dir)


def _photo_jpegs(spark: SparkSession, args: Namespace) -> None:
    payloads = photos.upright_jpegs(read_binary_files(spark, args.photo_dir))
    write_table(payloads, args.output_dir, "upright_jpegs")


def _photo_backgrounds(spark: SparkSession, args: Namespace) -> None:
    files = read_binary_files(spark, args.photo_dir)
    photos.remove_photo_backgrounds(files, args.output_dir, _build_remover(spark, args))


def _stream_backgrounds(spark: SparkSession, args: Namespace) -> None:
    remover = _build_remover(spark, args)
    is_socket_source = args.source.startswith(SOCKET_PREFIX)
    interval = args.interval or ("1 second" if is_socket_source else None)
    sink_config = Destination(args.output_dir, interval, args.checkpoint)
    job = frame_streams.remove_backgrounds(
        read_line_stream(spark, args.source), sink_config, remover
    )
    job.result()
