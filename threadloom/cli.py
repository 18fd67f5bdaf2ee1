"""Run a study from a TOML file, or a built-in query on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from threadloom.jobs.study import STAGES, Study, StudySettings
from threadloom.operators.encoders import Encoder, HashingEncoder, ModelEncoder
from threadloom.operators.records import RECORD_KINDS
from threadloom.plans import (
    discovery,
    ingest,
    selection,
    streams,
    topics,
    vectors,
    vocabulary,
)
from threadloom.runtime import build_session
from threadloom.settings import ClusterSettings, EventWindow, LayoutSettings, Selection
from threadloom.sources.sentence_models import OnnxModel


def named_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query_fn
        for module in (
            ingest,
            selection,
            vectors,
            discovery,
            topics,
            vocabulary,
            streams,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_study(text: str) -> StudySettings:
    """Parse study settings from TOML whose keys match the fields of :class:`StudySettings`."""
    parsers = {
        "kind": RECORD_KINDS.__getitem__,
        "encoder": _encoder,
        "selection": lambda section: Selection(**section),
        "profile_topics": lambda topics: topics if topics == "all" else tuple(topics),
        "layout": lambda section: LayoutSettings(**section),
        "clustering": lambda section: ClusterSettings(**section),
        "event": lambda section: EventWindow(**section),
        **dict.fromkeys(("months", "communities", "keywords"), tuple),
    }
    config = tomllib.loads(text)
    return StudySettings(
        **{
            key: parsers[key](value) if key in parsers else value
            for key, value in config.items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="threadloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    study_parser = subparsers.add_parser("study", help="run or continue a study")
    study_parser.add_argument(
        "settings", type=Path, help="a TOML file; see examples/study.toml"
    )
    study_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir", help="the folder of input tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, query_fn in queries.items():
            print(f"{name:34}{inspect.getdoc(query_fn)}")
    elif args.command == "study":
        settings = parse_study(args.settings.read_text(encoding="utf-8"))
        Study(build_session(), settings).run(args.stages)
    else:
        result_df = queries[args.name](build_session(), args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def _encoder(section: dict) -> Encoder:
    options = dict(section)
    match options.pop("type", None):
        case "hashing":
            return HashingEncoder(**options)
        case "onnx":
            return ModelEncoder(OnnxModel(**options))
        case other:
            raise ValueError(
                f"the encoder's type must be hashing or onnx, not {other!r}"
            )
