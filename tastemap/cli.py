"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from tastemap.jobs import (
    classification,
    embeddings,
    features,
    ingest,
    merges,
    streams,
    text,
)
from tastemap.session import build_session

JOBS = (
    text.word_count,
    ingest.ingest_ratings,
    ingest.ingest_questionnaires,
    features.movie_id_one_hot,
    features.genre_multi_hot,
    features.movie_rating_features,
    features.movie_feature_table,
    classification.evaluate_classifier,
    classification.train_classifier,
    classification.score_questionnaires,
    embeddings.sequence_embedding,
    embeddings.graph_embedding,
    embeddings.catalogue_embedding,
    embeddings.both_embeddings,
    merges.merge_rating_stats,
    merges.merge_transition_counts,
    merges.upsert_latest_ratings,
    merges.refresh_embeddings,
    streams.stream_word_counts,
    streams.stream_movie_rating_stats,
    streams.stream_daily_genre_likes,
    streams.stream_recent_likes,
    streams.stream_transition_counts,
    streams.stream_questionnaire_scores,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemap", description="Run a tastemap job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    rows_to_show = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastemap").setLevel(logging.INFO)
    result = job(build_session(f"tastemap {job.__name__}"), **args)
    if rows_to_show:
        result.show(rows_to_show, truncate=80)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        value_type, *_ = typing.get_args(parameter.annotation) or (
            parameter.annotation,
        )
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=value_type)
        elif value_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            parser.add_argument(
                option,
                type=value_type,
                default=parameter.default,
                help="default: %(default)r",
            )
