"""Command-line interface to list and run jobs, explore CSV files and start modelling runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from clickspark.ml import presets
from clickspark.ml.workflow import STAGES, ModellingRun
from clickspark.plans.catalog import JOBS
from clickspark.plans.exploration import explore_files
from clickspark.session import build_session


class CommandLine:
    """An extensible CLI with built-in ``list`` and ``run`` subcommands for the given ``jobs``."""

    def __init__(
        self, prog: str, description: str, jobs: Mapping[str, Callable]
    ) -> None:
        self._jobs = jobs
        self._parser = argparse.ArgumentParser(prog=prog, description=description)
        self._parser.add_argument(
            "--master", help="such as local[8]; omit under spark-submit"
        )
        self._commands = self._parser.add_subparsers(required=True)
        self.add("list", "list the jobs", self._list_jobs)
        run_parser = self.add_query(
            "run", "run one job and show its result", self._run_job
        )
        run_parser.add_argument("job", choices=jobs, metavar="JOB")
        run_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        run_parser.add_argument(
            "--out", help="folder for the tables and models that the job stores"
        )

    def add(
        self, name: str, help_text: str, handler: Callable
    ) -> argparse.ArgumentParser:
        """Register a subcommand and return its parser. ``handler`` receives the parsed options."""
        parser = self._commands.add_parser(name, help=help_text)
        parser.set_defaults(command=handler)
        return parser

    def add_query(
        self, name: str, help_text: str, query: Callable
    ) -> argparse.ArgumentParser:
        """Register a subcommand whose resulting DataFrame is shown and optionally saved."""
        parser = self.add(
            name, help_text, lambda options: _show_result(query(options), options)
        )
        parser.add_argument(
            "--save", help="new folder that receives the whole result as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        return parser

    def run(self, argv: Sequence[str] | None) -> None:
        """Parse the arguments and run the selected subcommand."""
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("clickspark").setLevel(logging.INFO)
        options = self._parser.parse_args(argv)
        options.command(options)

    def _list_jobs(self, _: argparse.Namespace) -> None:
        for name, job in self._jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")

    def _run_job(self, options: argparse.Namespace) -> DataFrame:
        job = self._jobs[options.job]
        if options.out and "out" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} stores nothing; use --save to keep its result"
            )
        spark = build_session(options.master)
        return job(spark, options.data, **({"out": options.out} if options.out else {}))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    cli = CommandLine("clickspark", "Ad-click analytics on Spark.", JOBS)

    explore_parser = cli.add(
        "explore", "report on delivered CSV files", _run_exploration
    )
    explore_parser.add_argument(
        "--delivered", required=True, help="folder that holds train or sample"
    )
    explore_parser.add_argument("--out", required=True, help="folder for the reports")

    model_parser = cli.add("model", "start or resume a modelling run", _run_modelling)
    model_parser.add_argument("--out", required=True, help="folder of the run")
    model_parser.add_argument(
        "--staged", required=True, help="folder of the staged files"
    )
    model_parser.add_argument(
        "--valid", help="Parquet log for early stopping; omit to hold clicks out"
    )
    model_parser.add_argument(
        "--delivered", help="CSV files to stage; omit to reuse the staged ones"
    )
    model_parser.add_argument(
        "--sample", action="store_true", help="train on the sample, not the log"
    )
    model_parser.add_argument(
        "--long-trees",
        type=int,
        default=presets.SUBSAMPLED_NUM_TREES,
        help="trees of the subsampled ensemble (default: %(default)s)",
    )
    model_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    cli.run(argv)


def _show_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
        result_df = result_df.sparkSession.read.parquet(options.save)
    result_df.show(options.show, truncate=False)


def _run_exploration(options: argparse.Namespace) -> None:
    overview_df = explore_files(
        build_session(options.master), options.delivered, options.out
    )
    overview_df.filter("report IN ('records', 'cardinality', 'label', 'delay')").show()


def _run_modelling(options: argparse.Namespace) -> None:
    run = ModellingRun(
        build_session(options.master),
        options.out,
        options.staged,
        options.valid,
        delivered=options.delivered,
        use_sample=options.sample,
        families=presets.family_grids(options.long_trees),
        auc_grid=presets.subsampled_grid(options.long_trees),
    )
    run.start(options.stop_after).show()
