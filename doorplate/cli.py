"""Command-line interface: ``python -m doorplate --store FOLDER COMMAND``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorplate.functions.projection import STATE_PLANE_SRID
from doorplate.jobs import footprints, workflows
from doorplate.jobs.deliveries import EmptyDeliveryError
from doorplate.jobs.gazetteer import store_corners
from doorplate.jobs.geocoding import look_up_candidates, geocode_to_json
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import (
    GAZETTEER,
    TableWriterConflictError,
    StaleBlocksError,
    build_all_blocks,
    build_blocks,
)
from doorplate.jobs.training import retrain_and_link
from doorplate.jobs.uploads import RejectedUploadError, load_csv
from doorplate.model import Model, load_model, read_vocabulary, save_model
from doorplate.operators.footprints import DEFAULT_LOCALITY
from doorplate.operators.keys import PrimaryKeyError
from doorplate.session import build_session
from doorplate.sources.files import ENCODINGS, MixedFileNamingError
from doorplate.sources.label_files import read_address_array, read_label_folder
from doorplate.sources.schemas import TABLE_SCHEMAS
from doorplate.storage.store import MissingTableError, Store
from doorplate.streaming.requests import start_geocoding
from doorplate.streaming.running import stream_files

_USER_ERRORS = (
    EmptyDeliveryError,
    FileNotFoundError,
    MissingTableError,
    MixedFileNamingError,
    PrimaryKeyError,
    RejectedUploadError,
    TableWriterConflictError,
    StaleBlocksError,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        getattr(options, "train", False)
        and options.command == "gazetteer"
        and not options.messy
    ):
        parser.error("--train needs --messy")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("doorplate").setLevel(logging.INFO)
    try:
        options.run(Store(build_session(), options.store), options)
    except _USER_ERRORS as error:
        parser.exit(1, f"doorplate: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "doorplate", description="Match messy addresses to a gazetteer on Spark."
    )
    parser.add_argument(
        "--store",
        required=True,
        help="shared folder that holds the tables, models and reports",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    init = add_command("init", _run_init)
    init.add_argument(
        "--terms", required=True, help="Parquet table of term, kind and standard"
    )

    gazetteer = add_command("gazetteer", _run_gazetteer)
    gazetteer.add_argument(
        "--load", metavar="FOLDER", help="zipped DBF files to merge into the gazetteer"
    )
    gazetteer.add_argument(
        "--corners", action="store_true", help="rebuild the table of where streets meet"
    )
    gazetteer.add_argument(
        "--messy",
        help="addresses to train with: Parquet or a .json array, with complete_address",
    )

    uploads = add_command("uploads", _run_uploads)
    uploads.add_argument(
        "--jobs", required=True, help="Parquet table with the settings of each data set"
    )
    uploads.add_argument("--name", help="work on this job only")
    uploads.add_argument(
        "--load", metavar="FOLDER", help="CSV files, in a subfolder per job_id"
    )
    uploads.add_argument(
        "--link", action="store_true", help="link the rows that have no address_id"
    )

    csv = add_command("csv", _run_csv)
    csv.add_argument("path", help="a CSV file with a header, or a folder of them")
    csv.add_argument("--name", required=True, help="name of the data set")
    csv.add_argument(
        "--address-fields",
        nargs="+",
        required=True,
        help="the columns that make up the address, in order",
    )
    csv.add_argument(
        "--key",
        help="the column that identifies a record; without one, records are numbered",
    )
    csv.add_argument("--delimiter", default=",")
    csv.add_argument(
        "--quote",
        default='"',
        help="the character that encloses fields; empty for none",
    )
    csv.add_argument("--encoding", default="utf-8", type=str.lower, choices=ENCODINGS)
    csv.add_argument(
        "--free-form-dates",
        action="store_true",
        help="also read spellings like 'Jan 5, 2020' as dates",
    )
    csv.add_argument(
        "--lossless",
        action="store_true",
        help="keep leading zeros and times of day when typing columns",
    )
    csv.add_argument(
        "--link", action="store_true", help="also block and link the table"
    )

    link = add_command("link", _run_link)
    link.add_argument(
        "table",
        help="a stored messy table; --train also writes the next label_queue from it",
    )

    for trainable in (gazetteer, uploads, link):
        trainable.add_argument(
            "--train",
            action="store_true",
            help="learn a model from the stored and new labels",
        )
        trainable.add_argument("--pairs", help="Parquet table of new labelled pairs")
        trainable.add_argument(
            "--label-files", metavar="FOLDER", help="new JSON label files"
        )
        trainable.add_argument(
            "--block",
            action="store_true",
            help="rebuild block tables with the current model",
        )

    buildings = add_command("footprints", _run_footprints)
    buildings.add_argument(
        "--load",
        metavar="FOLDER",
        help="zipped shapefiles to replace the footprints by",
    )
    buildings.add_argument(
        "--srid",
        type=int,
        default=STATE_PLANE_SRID,
        help="coordinate system of the shapes",
    )
    buildings.add_argument(
        "--locality",
        default=DEFAULT_LOCALITY,
        help="town and state to end each address with",
    )
    buildings.add_argument(
        "--link", action="store_true", help="give the footprints an address_id"
    )

    geocode = add_command("geocode", _run_geocode)
    source = geocode.add_mutually_exclusive_group(required=True)
    source.add_argument("--address", help="one address; its JSON reply is printed")
    source.add_argument(
        "--table",
        help="Parquet table with the column address; replies go to the table 'geocoded'",
    )
    source.add_argument(
        "--stream",
        metavar="FOLDER",
        help="arriving request files; replies go to the table 'replies'",
    )
    source.add_argument(
        "--candidates",
        metavar="ADDRESS",
        help="print an address's blocks and points, unscored",
    )
    geocode.add_argument(
        "--every", help="keep watching the stream's folder, such as '30 seconds'"
    )

    show = add_command("show", _run_show)
    show.add_argument(
        "name", help="such as gazetteer, label_queue or reports/uploads/refused"
    )
    show.add_argument(
        "--copy-to",
        metavar="FOLDER",
        help="a new folder to write the whole table to, as Parquet",
    )
    return parser


def _run_init(store: Store, options: argparse.Namespace) -> None:
    """Save the stock model with your address vocabulary."""
    save_model(store, Model(read_vocabulary(store.spark.read.parquet(options.terms))))


def _run_gazetteer(store: Store, options: argparse.Namespace) -> None:
    """Load the gazetteer, train a model and block the gazetteer."""
    messy = _read_messy_addresses(store, options.messy) if options.messy else None
    training_input = _load_training_input(store, options)
    workflows.prepare_gazetteer(
        store, load=options.load, train=training_input, messy=messy, block=options.block
    )
    if options.corners:
        store_corners(store, store.read(GAZETTEER), load_model(store).vocabulary)


def _run_uploads(store: Store, options: argparse.Namespace) -> None:
    """Load, block and link CSV data sets."""
    stages = dict(
        load=options.load,
        train=_load_training_input(store, options),
        block=options.block,
        link=options.link,
    )
    workflows.link_uploads(
        store, store.spark.read.parquet(options.jobs), options.name, **stages
    )


def _run_csv(store: Store, options: argparse.Namespace) -> None:
    """Load and link one CSV data set without a table of settings; prints the name of its table."""
    settings = (
        options.address_fields,
        options.key,
        options.delimiter,
        options.encoding,
        options.lossless,
    )
    table = load_csv(
        store,
        options.name,
        options.path,
        *settings,
        options.quote,
        options.free_form_dates,
    )
    if options.link:
        build_blocks(store, table)
        link_stored_table(store, table)
    print(table)


def _run_link(store: Store, options: argparse.Namespace) -> None:
    """Link the rows of a stored table that are still unlinked, as after a refresh or with new labels."""
    if training_input := _load_training_input(store, options):
        retrain_and_link(
            store, options.table, training_input.pairs, training_input.files
        )
        return
    if options.block:
        build_all_blocks(store, options.table)
    link_stored_table(store, options.table)


def _run_footprints(store: Store, options: argparse.Namespace) -> None:
    """Load building footprints and link them to the gazetteer."""
    if options.load:
        footprints.load_footprints(store, options.load, options.srid, options.locality)
    if options.link:
        footprints.link_footprints(store)


def _run_geocode(store: Store, options: argparse.Namespace) -> None:
    """Geocode one address, a table or a stream."""
    spark = store.spark
    if options.stream:
        requests = stream_files(
            spark, options.stream, TABLE_SCHEMAS["geocode_requests"]
        )
        start_geocoding(store, requests, options.every).awaitTermination()
    elif options.table:
        store.replace(
            "geocoded", geocode_to_json(store, spark.read.parquet(options.table))
        )
    elif options.candidates is not None:
        print(
            json.dumps(look_up_candidates(store, options.candidates).first().asDict())
        )
    else:
        print(geocode_to_json(store, options.address).first().reply)


def _run_show(store: Store, options: argparse.Namespace) -> None:
    """Print a table's or report's properties and first rows."""
    print(json.dumps(store.properties(options.name), indent=2))
    if store.folders(options.name):
        store.read(options.name).show()
        if options.copy_to:
            store.read(options.name).write.parquet(options.copy_to)


def _read_messy_addresses(store: Store, path: str) -> DataFrame:
    return (
        read_address_array(store.spark, path)
        if path.endswith(".json")
        else store.spark.read.parquet(path)
    )


def _load_training_input(
    store: Store, options: argparse.Namespace
) -> workflows.TrainingInput | None:
    if not options.train:
        return None
    return workflows.TrainingInput(
        load_model(store).vocabulary,
        pairs=store.spark.read.parquet(options.pairs) if options.pairs else None,
        files=(
            read_label_folder(store.spark, options.label_files)
            if options.label_files
            else None
        ),
    )
