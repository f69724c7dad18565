"""Run one corpus operator, with its usual settings, from a Parquet table to a new folder."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillmart.errors import MartError
from tillmart.llm import (
    best_fit,
    burst_trie,
    collocations,
    decontamination,
    extraction,
    languages,
    packing,
    quality,
    queries,
    shards,
    simhash,
    substrings,
    token_counts,
    warc,
)
from tillmart.llm.tokenizing import read_vocabulary
from tillmart.session import build_session
from tillmart.sources import files
from tillmart.sources.formats import read_table

Arguments = argparse.Namespace
Command = Callable[[Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, after printing why, if it stops on its inputs or settings."""
    arguments = _build_parser().parse_args(argv)
    try:
        result = arguments.run(arguments)
        result.write.parquet(files.join(arguments.output, *arguments.listing))
    except MartError as stop:
        print(f"tillmart.llm: {stop}", file=sys.stderr)
        return 1
    return 0


def _read_input(arguments: Arguments) -> DataFrame:
    return read_table(build_session(), arguments.input)


def _write_warc(arguments: Arguments) -> DataFrame:
    """Write pages as WARC archives, listed in <output>/index."""
    return warc.write_archives(_read_input(arguments), arguments.output)


def _read_warc(arguments: Arguments) -> DataFrame:
    """Read a folder of WARC archives into their records and damaged gaps."""
    return warc.read_archives(warc.find_archives(build_session(), arguments.input))


def _extract_text(arguments: Arguments) -> DataFrame:
    """Extract the main text of pages."""
    pages = _read_input(arguments)
    labels = (
        read_table(pages.sparkSession, arguments.labels) if arguments.labels else None
    )
    return extraction.extract_main_text(
        pages, extraction.train_weights(pages, labels=labels)
    )


def _identify_languages(arguments: Arguments) -> DataFrame:
    """Give every document its languages, learning from those that have a lang."""
    docs = _read_input(arguments)
    return languages.identify_languages(docs, languages.train_language_model(docs))


def _filter_quality(arguments: Arguments) -> DataFrame:
    """Drop documents that are short, repetitive, or unlike their language and source."""
    return quality.drop_low_quality(_read_input(arguments))


def _drop_near_duplicates(arguments: Arguments) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(_read_input(arguments))


def _remove_repeats(arguments: Arguments) -> DataFrame:
    """Cut out the passages that occur more than once."""
    return substrings.remove_repeats(_read_input(arguments))


def _decontaminate(arguments: Arguments) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = read_table(build_session(), arguments.benchmark)
    return decontamination.drop_contaminated(_read_input(arguments), benchmark)


def _count_tokens(arguments: Arguments) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(
        _read_input(arguments), read_vocabulary(arguments.tokenizer)
    )


def _pack(arguments: Arguments) -> DataFrame:
    """Pack documents into padded sequences of token ids."""
    pieces = packing.tokenize_into_pieces(
        _read_input(arguments), read_vocabulary(arguments.tokenizer)
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def _pack_best_fit(arguments: Arguments) -> DataFrame:
    """Pack documents into few padded sequences of 2,048 ids, cutting only those that are longer."""
    rules = best_fit.BestFitRules()
    vocabulary = read_vocabulary(arguments.tokenizer)
    placed = best_fit.pack_best_fit(
        best_fit.split_documents(_read_input(arguments), vocabulary)
    )
    return packing.assemble_sequences(
        placed, packing.PackingRules(capacity=rules.capacity)
    )


def _mine_collocations(arguments: Arguments) -> DataFrame:
    """List each language's phrases that hold together most firmly."""
    return collocations.top_collocations(_read_input(arguments))


def _build_trie(arguments: Arguments) -> DataFrame:
    """List the distinct openings of conversations, with the tokens that sharing them would save."""
    return burst_trie.build_trie(_read_input(arguments)).nodes


def _write_shards(arguments: Arguments) -> DataFrame:
    """Write documents as token shards in training order, with their places in <output>/index."""
    layout = shards.ShardLayout(key=arguments.key)
    vocabulary = read_vocabulary(arguments.tokenizer)
    sequences, places = shards.concatenate_documents(
        _read_input(arguments), vocabulary, arguments.end_id, layout, is_stored=True
    )
    shards.write_shards(sequences, arguments.output, layout)
    return places


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *listing: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.add_argument("input")
        added.add_argument("output")
        added.set_defaults(run=run, listing=listing)
        return added

    command(_write_warc, "index")
    for run in (
        _read_warc,
        _identify_languages,
        _filter_quality,
        _drop_near_duplicates,
        _remove_repeats,
        _mine_collocations,
        _build_trie,
    ):
        command(run)
    command(_extract_text).add_argument(
        "--labels", help="table of some pages' true texts"
    )
    command(_decontaminate).add_argument(
        "--benchmark", required=True, help="table of items"
    )
    tokenizing = [command(run) for run in (_count_tokens, _pack, _pack_best_fit)]
    tokenizing.append(command(_write_shards, "index"))
    for each in tokenizing:
        each.add_argument(
            "--tokenizer",
            default=queries.TRAINING_TOKENIZER,
            help="a file in TOKENIZER_DIR",
        )
    tokenizing[-1].add_argument("--end-id", type=int, default=queries.END_OF_TEXT_ID)
    tokenizing[-1].add_argument(
        "--key", type=int, default=0, help="of the training order"
    )
    return parser
