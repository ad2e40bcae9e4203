"""Command-line interface for the corpus jobs and the token file and WARC readers."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickspark.cli import CommandLine
from clickspark.llm import queries, token_files, warc
from clickspark.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.repeated_passages,
        queries.similar_documents,
        queries.source_mix,
        queries.balanced_shards,
        queries.token_digests,
        queries.archive_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    cli = CommandLine("clickspark.llm", "Prepare text corpora on Spark.", JOBS)

    count_parser = cli.add_query(
        "count-tokens", "count each document of token files", _count_tokens
    )
    count_parser.add_argument("folder", help="folder of the files")
    count_parser.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    count_parser.add_argument(
        "--dtype", default="<u2", help="numpy type of an id (default: %(default)s)"
    )
    count_parser.add_argument(
        "--pattern", default="*.bin", help="file names (default: %(default)s)"
    )

    check_parser = cli.add_query(
        "check-archives", "list damaged WARC records", _check_archives
    )
    check_parser.add_argument("folder", help="folder of the *.warc.gz files")
    cli.run(argv)


def _count_tokens(options: argparse.Namespace) -> DataFrame:
    format_args = options.separator, options.dtype, options.pattern
    return token_files.count_tokens(
        build_session(options.master), options.folder, *format_args
    )


def _check_archives(options: argparse.Namespace) -> DataFrame:
    spark = build_session(options.master)
    records_df = warc.read_archives(spark, options.folder, payloads=False, strict=False)
    return records_df.filter("error IS NOT NULL").select("path", "offset", "error")
