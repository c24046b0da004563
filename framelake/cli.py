"""Object-detection analytics on Spark: detect, load, register and report."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, substring_index

from framelake.operators.suite import report_suite, separate_reports
from framelake.plans.detect import Model, detect_to_staging
from framelake.plans.end_to_end import Site, media_to_reports
from framelake.plans.load import Loader, load_new_files, load_until_first_bad_file
from framelake.plans.maintain import archive_old_rows, convert_csv_warehouse
from framelake.plans.sql_script import ScriptError, run_script
from framelake.queries import (
    detection,
    estimates,
    footage,
    reports,
    staging,
    timelines,
    warehouse,
)
from framelake.scratch import materialize, scratch_scope
from framelake.session import build_session
from framelake.sources.storage import StoragePath
from framelake.sources.warehouse import open_warehouse
from framelake.streaming.folders import detect_new_media, load_arriving_files
from framelake.streaming.job import StreamJob
from framelake.vision.detectors import DetectorFactory
from framelake.vision.lossless import LosslessDecoder
from framelake.vision.onnx_detector import OnnxDetector
from framelake.vision.opencv import OpenCvDecoder

# With "spark", Spark itself decodes the images, and only videos go to the decoder.
DECODERS = {
    "opencv": OpenCvDecoder,
    "spark": LosslessDecoder,
    "lossless": LosslessDecoder,
}

Arguments = argparse.Namespace


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``framelake.queries``, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            detection,
            staging,
            warehouse,
            footage,
            timelines,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_site(args: Arguments) -> Site:
    site_args = {
        field.name: getattr(args, field.name) for field in dataclasses.fields(Site)
    }
    overrides = {name: value for name, value in site_args.items() if value}
    return dataclasses.replace(Site.under(args.root), **overrides)


def _load_labels(
    spark: SparkSession, args: Arguments, make_detector: DetectorFactory
) -> DataFrame:
    schema = "class_id bigint, class_name string"
    if args.labels:
        return spark.read.csv(args.labels, schema, header=True, escape='"')
    class_names = make_detector().class_names() if args.weights else {}
    return spark.createDataFrame(list(class_names.items()), schema)


def _build_model(spark: SparkSession, args: Arguments) -> Model:
    decoder = args.decoder or ("opencv" if find_spec("cv2") else "spark")
    if args.weights:
        make_detector = partial(
            OnnxDetector.load, str(StoragePath(spark, args.weights))
        )
    else:
        make_detector = pkgutil.resolve_name(args.detector)
    labels_df = materialize(_load_labels(spark, args, make_detector))
    return Model(DECODERS[decoder](), make_detector, labels_df, decoder == "spark")


def _write_or_show(df: DataFrame, args: Arguments, name: str) -> None:
    if args.out:
        df.write.parquet(f"{args.out}/{name}")
    else:
        print(name)
        df.show(args.rows, truncate=False)


def _output_reports(suite_df: DataFrame, args: Arguments) -> None:
    for name, report_df in separate_reports(materialize(suite_df)).items():
        _write_or_show(report_df, args, name)


def _run_streaming_job(job: StreamJob, args: Arguments, name: str) -> None:
    if args.every:
        job.watch(args.every)
    else:
        _write_or_show(job.drain(), args, name)


def _exit_status(file_status_df: DataFrame) -> int:
    return 0 if file_status_df.filter(isnotnull("cause")).isEmpty() else 1


def detect(spark: SparkSession, args: Arguments) -> None:
    """Score all images and videos, and stage one record per object."""
    site = _build_site(args)
    result = detect_to_staging(
        spark, site.images, site.videos, site.staging, _build_model(spark, args)
    )
    print(f"staged {result.detections} detections")
    _write_or_show(result.unreadable, args, "unreadable_files")


def load(spark: SparkSession, args: Arguments) -> int:
    """Load new staging files into the warehouse. Exits with 1 if any file was rejected."""
    site = _build_site(args)
    load_fn = load_until_first_bad_file if args.strict else load_new_files
    history_table = Loader(spark, site.warehouse, site.checkpoint).history
    previous_load_count = history_table.version().progress.get("loads", 0)
    file_status_df = load_fn(
        spark, site.staging, site.warehouse, site.checkpoint, args.new_ids_only
    )
    _write_or_show(file_status_df.orderBy(isnull("cause"), "file_path"), args, "files")
    _write_or_show(
        history_table.read().filter(col("load_number") > previous_load_count),
        args,
        "batches",
    )
    return _exit_status(file_status_df)


def history(spark: SparkSession, args: Arguments) -> None:
    """List all published batches, most recent load first."""
    site = _build_site(args)
    batches_df = Loader(spark, site.warehouse, site.checkpoint).history.read()
    _write_or_show(
        batches_df.orderBy(desc("load_number"), *batches_df.columns[:4]),
        args,
        "batches",
    )


def register(spark: SparkSession, args: Arguments) -> None:
    """Register the current warehouse version as an external table in the catalog."""
    site = _build_site(args)
    print(open_warehouse(spark, site.warehouse).register(site.database, site.table))


def report(spark: SparkSession, args: Arguments) -> None:
    """Run the six standard reports on the warehouse."""
    _output_reports(
        report_suite(open_warehouse(spark, _build_site(args).warehouse).read()), args
    )


def run(spark: SparkSession, args: Arguments) -> int:
    """Run detect, load, register and report end to end. Exits with 1 if any file was rejected."""
    model = _build_model(spark, args)
    result = media_to_reports(
        spark, _build_site(args), model, new_ids_only=args.new_ids_only
    )
    _output_reports(result.reports, args)
    return _exit_status(result.files)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL script against the warehouse database, and write or print each result."""
    site = _build_site(args)
    open_warehouse(spark, site.warehouse).register(site.database, site.table)
    try:
        results = run_script(
            spark, StoragePath(spark, args.script).read_text(), site.database
        )
        for query_number, result_df in enumerate(results, 1):
            _write_or_show(result_df, args, f"query_{query_number}")
    except ScriptError as error:
        raise SystemExit(str(error)) from error


def watch_media(spark: SparkSession, args: Arguments) -> None:
    """Incrementally score media files added since the last run."""
    site = _build_site(args)
    checkpoint = f"{args.root}/streams/media"
    folders = site.images, site.videos, site.staging
    job = detect_new_media(spark, *folders, checkpoint, _build_model(spark, args))
    _run_streaming_job(job, args, "unreadable_files")


def watch_staging(spark: SparkSession, args: Arguments) -> None:
    """Load staging files as they arrive."""
    site = _build_site(args)
    checkpoint = f"{args.root}/streams/staging"
    loader = Loader(spark, site.warehouse, site.checkpoint, args.new_ids_only)
    job = load_arriving_files(spark, site.staging, checkpoint, loader)
    _run_streaming_job(job, args, "refused_files")


def adopt_checkpoint(spark: SparkSession, args: Arguments) -> None:
    """Mark the staging files listed in a text file, one path per line, as already loaded."""
    site = _build_site(args)
    paths_df = spark.read.text(args.source).select(substring_index("value", "/", -2))
    Loader(spark, site.warehouse, site.checkpoint).adopt(paths_df.toDF("loaded_path"))


def adopt_csv(spark: SparkSession, args: Arguments) -> None:
    """Import a folder of published CSV batches into the warehouse."""
    site = _build_site(args)
    table = open_warehouse(spark, site.warehouse)
    totals_df = convert_csv_warehouse(
        spark, args.source, table, site.database, site.table
    )
    _write_or_show(totals_df, args, "control_totals")


def archive(spark: SparkSession, args: Arguments) -> None:
    """Move the detections that are past their retention period to an archive table."""
    locations = _build_site(args).warehouse, args.to or f"{args.root}/archive"
    archive_old_rows(
        *(open_warehouse(spark, location) for location in locations), args.keep_days
    )


def tidy(spark: SparkSession, args: Arguments) -> None:
    """Compact the warehouse's small parts, and list folders that are no longer referenced."""
    site = _build_site(args)
    table = open_warehouse(spark, site.warehouse)
    table.compact()
    for folder in table.unused_parts():
        print(folder)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a site's warehouse or on a folder of Parquet tables."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args, args.name)


def _add_site(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help="the folder that holds the standard layout")
    for name, default in dataclasses.asdict(Site.under("ROOT")).items():
        parser.add_argument(f"--{name}", help=f"default: {default}")


def _add_model(parser: argparse.ArgumentParser) -> None:
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--weights", help="pretrained weights in the ONNX format")
    model_group.add_argument("--detector", help="a detector factory, as module:name")
    parser.add_argument(
        "--labels", help="CSV of class_id, class_name; default: from the weights"
    )
    parser.add_argument(
        "--decoder", choices=DECODERS, help="default: opencv, or else spark"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", help="write whole results as Parquet into this folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --out"
    )


def _add_scope(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--new-ids-only", action="store_true", help="skip ids that are stored"
    )


def _add_strict(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="stop at the first bad file"
    )


def _add_interval(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running and polling"
    )


def _add_source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="what to take over")


def _add_script(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "script", help="a file of SQL statements, each ended by a semicolon"
    )


def _add_retention(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-days", type=int, required=True, help="before the latest load"
    )
    parser.add_argument("--to", help="default: ROOT/archive")


def _add_query(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    parser.add_argument(
        "data", help="the folder that holds warehouse/ or <table>.parquet"
    )


COMMANDS = {
    detect: (_add_site, _add_model, _add_output),
    load: (_add_site, _add_scope, _add_strict, _add_output),
    history: (_add_site, _add_output),
    register: (_add_site,),
    report: (_add_site, _add_output),
    run: (_add_site, _add_model, _add_scope, _add_output),
    sql: (_add_site, _add_script, _add_output),
    watch_media: (_add_site, _add_model, _add_interval, _add_output),
    watch_staging: (_add_site, _add_scope, _add_interval, _add_output),
    adopt_checkpoint: (_add_site, _add_source),
    adopt_csv: (_add_site, _add_source, _add_output),
    archive: (_add_site, _add_retention),
    tidy: (_add_site,),
    query: (_add_query, _add_output),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="framelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_groups in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("framelake").setLevel(logging.INFO)
    with scratch_scope():
        return args.command(build_session(), args) or 0
