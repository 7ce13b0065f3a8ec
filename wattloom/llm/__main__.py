"""Apply one operator to a corpus: ``python -m wattloom.llm JOB DATA_DIR OUT_PATH``."""

import argparse
import logging
from collections.abc import Sequence

from wattloom.llm import queries
from wattloom.llm.sharding import write_shards
from wattloom.session import build_session

JOBS = (
    queries.formatted_conversations,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.shard_manifest,
    queries.document_shards,
    queries.embedding_neighbours,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.training_sequences,
    queries.embedding_duplicates,
    queries.token_digests,
    queries.simhash_groups,
    queries.conversation_trie,
    queries.document_languages,
    queries.top_collocations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m wattloom.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of corpus tables")
        subparser.add_argument(
            "out_path", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    result = options.job(
        build_session(f"wattloom {options.job.__name__}"), options.data_dir
    )
    if options.job is queries.document_shards:
        write_shards(result, options.out_path)
    else:
        result.write.parquet(options.out_path)


if __name__ == "__main__":
    main()
