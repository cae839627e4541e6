"""Command-line interface. Run ``python -m counterhand --help`` for usage."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from counterhand import importing, plans
from counterhand.artifacts import ARTIFACT_NAMES, Artifacts, TrainingSettings
from counterhand.models.encoders import Encoder, hashed_encoder
from counterhand.models.onnx_encoder import load_onnx_encoder
from counterhand.models.tagger import TaggerSettings
from counterhand.session import get_session
from counterhand.sources.storage import write_table
from counterhand.sources.tables import SCHEMAS
from counterhand.streaming import events, sessions
from counterhand.streaming.feeds import Feed
from counterhand.streaming.scrapes import CatalogStream

STREAMS = {
    "replies": events.replies,
    "entities": events.rule_entities,
    "searches": events.purchase_searches,
    "help": events.help_answers,
    "conversations": sessions.conversations,
    "chat": sessions.conversation_replies,
    "dialogues": lambda artifacts, sink: sessions.guided_dialogues(
        artifacts.spark, sink
    ),
    "catalog": lambda artifacts, sink: CatalogStream(artifacts.spark, sink),
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``counterhand.plans`` that return a DataFrame, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                member.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(member).return_annotation is DataFrame
            ):
                jobs[name] = member
    return jobs


def _load_encoder(spark: SparkSession, options: argparse.Namespace) -> Encoder:
    return (
        load_onnx_encoder(spark, options.encoder)
        if options.encoder
        else hashed_encoder()
    )


def _load_artifacts(options: argparse.Namespace, artifacts_dir: str) -> Artifacts:
    spark = get_session()
    return Artifacts(spark, artifacts_dir, _load_encoder(spark, options))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(get_batch_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = get_batch_jobs()[options.job]
    artifacts = _load_artifacts(
        options, options.artifacts or f"{options.output}/artifacts"
    )
    kwargs = {
        "output_dir": options.output,
        "artifacts": artifacts,
        "encoder": artifacts.encoder,
    }
    kwargs |= {"model_dir": options.encoder} if options.encoder else {}
    accepted_params = inspect.signature(job).parameters.keys() & kwargs.keys()
    result = job(
        artifacts.spark,
        options.data,
        **{name: kwargs[name] for name in accepted_params},
    )
    write_table(result, f"{options.output}/result")


def _import(options: argparse.Namespace) -> None:
    importing.import_files(get_session(), options.csv, options.kind, options.data)


def _build(options: argparse.Namespace) -> None:
    training = TrainingSettings(
        options.passes,
        TaggerSettings(options.slot_bits),
        options.epochs,
        options.triplets,
    )
    artifacts = replace(_load_artifacts(options, options.artifacts), training=training)
    artifacts.build(options.data, ARTIFACT_NAMES, options.afresh)


def _update(options: argparse.Namespace) -> None:
    artifacts = _load_artifacts(options, options.artifacts)
    annotations = artifacts.spark.read.schema(SCHEMAS["annotations"]).parquet(
        options.annotations
    )
    artifacts.update_tagger(annotations, options.passes)


def _stream(options: argparse.Namespace) -> None:
    artifacts = _load_artifacts(options, options.artifacts)
    feed = Feed(artifacts.spark, options.source, options.checkpoint, options.interval)
    stream = STREAMS[options.job](artifacts, options.sink)
    stream.start(feed).awaitTermination()
    if options.flush and isinstance(stream, sessions.DialogueStream):
        stream.flush(feed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "counterhand", description="Conversational product search."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the batch jobs").set_defaults(
        action=_list_jobs
    )

    load = commands.add_parser("import", help="make an input table out of CSV files")
    load.add_argument("kind", choices=importing.TABLES)
    load.add_argument("--csv", required=True, help="file or folder to read")
    load.add_argument(
        "--data", required=True, help="folder of input tables to write to"
    )
    load.set_defaults(action=_import)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.add_argument(
            "--encoder", help="folder with model.onnx and tokenizer.json"
        )
        subparser.set_defaults(action=action)
        return subparser

    build = add_command(
        "build", _build, "build all tables and models that the assistant serves from"
    )
    build.add_argument("--data", required=True, help="folder of input tables")
    build.add_argument("--artifacts", required=True, help="folder to build them in")
    build.add_argument(
        "--afresh", action="store_true", help="rebuild even what is up to date"
    )

    update = add_command(
        "update", _update, "teach a built assistant's tagger new hand annotations"
    )
    update.add_argument("--artifacts", required=True, help="folder of an earlier build")
    update.add_argument(
        "--annotations", required=True, help="Parquet file or folder of them"
    )

    defaults = TrainingSettings()
    for subparser, flag, default, help_text in (
        (
            build,
            "--passes",
            defaults.tagger_passes,
            "the tagger's passes over its corpus",
        ),
        (
            build,
            "--slot-bits",
            defaults.tagger.slot_bits,
            "the tagger has 2 to this power of rows",
        ),
        (build, "--epochs", defaults.projection_epochs, "the projections' epochs"),
        (
            build,
            "--triplets",
            defaults.triplets_per_epoch,
            "the projections' triplets per epoch",
        ),
        (update, "--passes", defaults.tagger_passes, "passes over the annotations"),
    ):
        subparser.add_argument(
            flag, type=int, default=default, help=f"{help_text} ({default})"
        )

    run = add_command(
        "run", _run_job, "run a batch job and write its rows to OUTPUT/result"
    )
    run.add_argument("job", choices=sorted(get_batch_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output", required=True, help="folder for all that the job stores"
    )
    run.add_argument(
        "--artifacts", help="folder of an earlier build, to reuse its models"
    )

    stream = add_command("stream", _stream, "run a streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--artifacts", default="artifacts", help="folder of an earlier build"
    )
    stream.add_argument("--sink", required=True, help="folder for the results")
    stream.add_argument(
        "--checkpoint", required=True, help="folder for progress and state"
    )
    stream.add_argument(
        "--interval", help='such as "30 seconds"; else stop once caught up'
    )
    stream.add_argument(
        "--flush", action="store_true", help="end all sessions when stopping"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(options)
