"""Run one corpus operator with its production settings over a folder of corpus tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tickerloom.llm import queries
from tickerloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.main_text,
        queries.quality_rules,
        queries.quality_scores,
        queries.line_dedup,
        queries.span_dedup,
        queries.near_duplicates,
        queries.source_mix,
        queries.sentence_pieces,
        queries.token_archive,
        queries.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, and write or show its result."""
    parser = ArgumentParser(prog="python -m tickerloom.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data-dir", required=True, help="a folder with one TABLE.parquet each"
    )
    parser.add_argument(
        "--output", help="a new folder; without it the first rows are shown"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
