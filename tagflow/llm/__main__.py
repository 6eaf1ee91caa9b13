"""Run a corpus operator on a data directory: `python -m tagflow.llm NAME DATA OUTPUT`."""

import argparse
from collections.abc import Sequence

from tagflow.llm import queries
from tagflow.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.document_licenses,
        queries.document_languages,
        queries.near_duplicates,
        queries.hamming_neighbours,
        queries.embedding_neighbours,
        queries.sampled_segmentations,
        queries.packed_documents,
        queries.repeated_passages,
        queries.formatted_chats,
        queries.benchmark_matches,
        queries.document_manifest,
        queries.token_round_trips,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tagflow.llm",
        epilog="\n".join(f"{name:<24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.name](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
