"""Command-line interface: ``python -m airtoll <job> ...``."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airtoll import queries
from airtoll.errors import InputError
from airtoll.functions.numbers import all_finite
from airtoll.models.forest import ForestSettings
from airtoll.models.saved import load_forest, save_forest
from airtoll.models.tuning import Search, settings_grid
from airtoll.operators.sampling import BALANCING_STRATEGIES, N_FOLDS
from airtoll.plans import (
    balanced,
    ingest,
    labelling,
    mortality,
    publishing,
    study,
    tuned,
)
from airtoll.schema import CAUSE_CUTOFFS, SEED, STUDY_YEARS
from airtoll.session import create_session
from airtoll.sources.archives import read_archives, stream_archives
from airtoll.sources.prepared import CSV, TSV
from airtoll.sources.tables import read_table, stream_table
from airtoll.storage.folders import write_table
from airtoll.streaming import archives, monitor, scoring, summaries

LAYOUTS = {layout.name: layout for layout in (TSV, CSV)}

# Maps each stream name to its input table and start function.
STREAMS = {
    "class-profile": ("tsv_lines", summaries.start_class_profile),
    "annual-ratings": ("daily_readings", summaries.start_annual_ratings),
    "model-monitor": ("scored_rows", monitor.start_model_monitor),
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, sf_dir)`` functions in ``airtoll.queries``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def _year_range(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError(f"{text} holds no year")
    return years


def _cutoffs(text: str) -> dict[str, float]:
    return {
        cause: float(rate)
        for cause, rate in (pair.split("=") for pair in text.split(","))
    }


def _grid_values(text: str) -> tuple[str, list]:
    name, _, values = text.partition("=")
    types = {setting.name: setting.type for setting in fields(ForestSettings)}
    if name not in types:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(types)}")
    return name, [types[name](value) for value in values.split(",")]


def _build_search(args, defaults: Search) -> Search:
    """Apply the ``--grid`` and ``--folds`` overrides to a job's default hyperparameter search."""
    values = {
        setting.name: list(
            dict.fromkeys(getattr(c, setting.name) for c in defaults.candidates)
        )
        for setting in fields(ForestSettings)
    }
    candidates = settings_grid(**values | dict(args.grid))
    return replace(defaults, candidates=candidates, n_folds=args.folds)


def _show(df: DataFrame) -> None:
    df.show(60, truncate=False)


def _show_problems(result: ingest.Loaded) -> None:
    _show(result.problems.groupBy("problem").count())


def _read_study_inputs(spark: SparkSession, args) -> list[DataFrame]:
    table_names = ("counties", "states", "mortality_rates")
    tables = [read_table(spark, args.tables, name) for name in table_names]
    return [read_archives(spark, args.archives), *tables]


def _ingest(spark: SparkSession, args) -> None:
    """Unpack the yearly archives into one combined CSV dataset."""
    result = ingest.ingest_archives(
        spark, args.archives, args.output, args.years, args.strict
    )
    _show_problems(result)


def _refresh(spark: SparkSession, args) -> None:
    """Add new and revised archives to a dataset of their lines."""
    result = ingest.refresh_lines(
        read_archives(spark, args.archives), args.output, args.years
    )
    _show(result.rows.groupBy("outcome").count())
    _show(result.problems)
    if args.compact:
        ingest.line_dataset(spark, args.output).compact()


def _records(spark: SparkSession, args) -> None:
    """Turn the yearly archives into a typed table of county-year records."""
    archives_df = read_archives(spark, args.archives)
    _show_problems(
        ingest.load_annual_records(archives_df, args.output, args.years, args.overwrite)
    )


def _merge_rates(spark: SparkSession, args) -> None:
    """Merge mortality releases into the table of current rates."""
    releases_df = read_table(spark, args.tables, "mortality_rates")
    _show(mortality.merge_releases(releases_df, args.output).groupBy("outcome").count())


def _prepare(spark: SparkSession, args) -> None:
    """Join the archives to mortality and write the files that the analyses read."""
    result = labelling.prepare_labelled_files(
        *_read_study_inputs(spark, args),
        args.output,
        args.cutoffs,
        args.years,
        args.overwrite,
    )
    _show_problems(result)


def _load(spark: SparkSession, args) -> None:
    """Turn prepared files into a typed table, and set their bad lines aside."""
    layout = LAYOUTS[args.layout]
    result = ingest.load_prepared_files(
        spark, args.input, layout, args.output, args.strict, args.overwrite
    )
    _show(result.problems.groupBy("reason").count())


def _tuned(spark: SparkSession, args) -> None:
    """Compare a baseline forest with a tuned one, on tab-separated files."""
    folders = args.report, args.ranking, args.quarantine
    analysis = tuned.run_tuned_analysis(
        spark,
        args.input,
        *folders,
        args.overwrite,
        search=_build_search(args, Search()),
        seed=args.seed,
    )
    for df in (analysis.class_profile, analysis.gooddays_summary, analysis.stages):
        _show(df)
    if args.save_model:
        print("saved as", save_forest(spark, analysis.tuning.winner, args.save_model))


def _finish_balanced(
    spark: SparkSession, args, analysis: balanced.BalancedAnalysis
) -> None:
    _show(analysis.results)
    for label, mortality_class in enumerate(analysis.forest.classes):
        print(f"label {label} is class {mortality_class}")
    if args.save_model:
        print("saved as", save_forest(spark, analysis.forest, args.save_model))


def _balanced(spark: SparkSession, args) -> None:
    """Fit and test a forest on undersampled rows of comma-separated files."""
    analysis = balanced.run_balanced_analysis(
        spark,
        args.input,
        args.quarantine,
        args.overwrite,
        strategy=args.strategy,
        seed=args.seed,
    )
    _finish_balanced(spark, args, analysis)


def _balanced_grid(spark: SparkSession, args) -> None:
    """Hold the best of 54 forest settings against the forest on undersampled rows."""
    folders = [
        f"{args.output}/{name}"
        for name in ("baseline_ranking", "tuned_ranking", "profile")
    ]
    search = _build_search(args, balanced.LARGE_SEARCH)
    analysis = balanced.run_balanced_grid_analysis(
        spark,
        args.input,
        *folders,
        args.quarantine,
        args.overwrite,
        search=search,
        seed=args.seed,
    )
    _finish_balanced(spark, args, analysis)


def _study(spark: SparkSession, args) -> None:
    """Run or resume the whole study, from archives to a tuned forest per cause."""
    inputs = _read_study_inputs(spark, args)
    search = _build_search(args, Search())
    _show(
        study.run_study(
            *inputs, args.output, args.cutoffs, args.years, search, args.seed
        )
    )


def _publish(spark: SparkSession, args) -> None:
    """Tune a forest, publish it as an MLlib pipeline in a new folder, and score the table."""
    input_df = read_table(spark, args.tables, "air_observations")
    search = _build_search(args, publishing.LEAF_SEARCH)
    _show(
        publishing.publish_tuned_model(
            input_df, args.model, args.output, search, args.seed
        )
    )


def _rules(spark: SparkSession, args) -> None:
    """List a saved forest's nodes, and its leaves as rules with the observations they cover."""
    input_df = read_table(spark, args.tables, "air_observations")
    _show(
        publishing.list_saved_forest(args.model, input_df, args.output, args.overwrite)
    )


def _score(spark: SparkSession, args) -> None:
    """Score the complete observations with a saved forest."""
    forest = load_forest(spark, args.model)
    valid_df = read_table(spark, args.tables, "air_observations").filter(
        all_finite(forest.features)
    )
    write_table(forest.score(valid_df), args.output, args.overwrite)


def _stream(spark: SparkSession, args) -> None:
    """Keep a table up to date as files are added to its input table."""
    table, start_stream = STREAMS[args.stream]
    start_stream(
        stream_table(spark, args.tables, table), args.output, args.every
    ).awaitTermination()


def _stream_archives(spark: SparkSession, args) -> None:
    """Keep the typed records of the latest readable archives as archives arrive."""
    stream_df = stream_archives(spark, args.archives)
    archives.start_archive_ingest(
        stream_df, args.output, args.every, args.years
    ).awaitTermination()


def _stream_scores(spark: SparkSession, args) -> None:
    """Score comma-separated lines with a saved forest as they arrive."""
    lines_df = stream_table(spark, args.tables, "csv_lines")
    query = scoring.start_scoring(
        lines_df, lambda: load_forest(spark, args.model), args.output, args.every
    )
    query.awaitTermination()


def _query(spark: SparkSession, args) -> None:
    """Run one of the ready-made queries, and show its first rows or save all of them."""
    result_df = get_available_queries()[args.query](spark, args.tables)
    _show(write_table(result_df, args.save, args.overwrite) if args.save else result_df)


_ANALYSIS_OPTIONS = "--quarantine --save-model --seed --overwrite"

# Maps each job name to its handler and CLI arguments.
_JOBS = {
    "ingest": (_ingest, "archives output --years --strict"),
    "refresh": (_refresh, "archives output --years --compact"),
    "records": (_records, "archives output --years --overwrite"),
    "merge-rates": (_merge_rates, "tables output"),
    "prepare": (_prepare, "archives tables output --cutoffs --years --overwrite"),
    "load": (_load, "layout input output --strict --overwrite"),
    "tuned": (_tuned, f"input report ranking --grid --folds {_ANALYSIS_OPTIONS}"),
    "balanced": (_balanced, f"input --strategy {_ANALYSIS_OPTIONS}"),
    "balanced-grid": (
        _balanced_grid,
        f"input output --grid --folds {_ANALYSIS_OPTIONS}",
    ),
    "study": (_study, "archives tables output --cutoffs --years --grid --folds --seed"),
    "publish": (_publish, "tables model output --grid --folds --seed"),
    "rules": (_rules, "model tables output --overwrite"),
    "score": (_score, "model tables output --overwrite"),
    "stream": (_stream, "stream tables output --every"),
    "stream-archives": (_stream_archives, "archives output --years --every"),
    "stream-scores": (_stream_scores, "model tables output --every"),
    "query": (_query, "query tables --save --overwrite"),
}


def _build_parser() -> argparse.ArgumentParser:
    query_names = sorted(get_available_queries())
    argument_specs = {
        "archives": {"help": "a folder of ZIP files, or a Parquet table of downloads"},
        "input": {"help": "prepared text files, or a Parquet table of their lines"},
        "tables": {"help": "the data folder that holds the Parquet tables"},
        "output": {"help": "the folder to write to"},
        "report": {"help": "the folder for the metrics report"},
        "ranking": {"help": "the folder for the feature ranking"},
        "model": {"help": "the folder of a saved forest"},
        "layout": {"choices": LAYOUTS},
        "stream": {"choices": STREAMS},
        "query": {
            "choices": query_names,
            "metavar": "query",
            "help": ", ".join(query_names),
        },
        "--years": {
            "type": _year_range,
            "default": STUDY_YEARS,
            "help": "such as 1980-2019",
        },
        "--cutoffs": {
            "type": _cutoffs,
            "default": CAUSE_CUTOFFS,
            "help": "the rates above which mortality is high, such as respiratory=65,infectious=42",
        },
        "--strategy": {"choices": BALANCING_STRATEGIES, "default": "share"},
        "--grid": {
            "type": _grid_values,
            "nargs": "+",
            "default": [],
            "help": "the values to try for some settings, such as max_depth=4,8 min_leaf_rows=1,50",
        },
        "--folds": {"type": int, "default": N_FOLDS},
        "--seed": {"type": int, "default": SEED},
        "--quarantine": {
            "help": "the folder for bad lines; by default one in the shared folder"
        },
        "--save-model": {"help": "a folder to save the final forest in"},
        "--save": {"help": "a folder to save the result in, as Parquet"},
        "--every": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on bad input instead of reporting it",
        },
        "--overwrite": {"action": "store_true", "help": "replace earlier output"},
        "--compact": {
            "action": "store_true",
            "help": "also write a snapshot of the current rows",
        },
    }
    parser = argparse.ArgumentParser(
        "airtoll", description="Relate air quality to mortality."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, signature) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for argument in signature.split():
            job_parser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = create_session(f"airtoll {args.job}")
        spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    try:
        args.run(spark, args)
    except (InputError, FileExistsError, FileNotFoundError) as error:
        sys.exit(f"airtoll {args.job}: {error}")
    except AnalysisException as spark_error:
        if spark_error.getCondition() != "PATH_NOT_FOUND":
            raise
        sys.exit(
            f"airtoll {args.job}: {spark_error.getMessageParameters()['path']} does not exist"
        )
