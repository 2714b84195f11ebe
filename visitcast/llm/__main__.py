"""Run a corpus query on a data folder: ``python -m visitcast.llm near_duplicates data/ groups/``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from visitcast.core.session import build_session
from visitcast.core.storage import list_names
from visitcast.llm import queries

QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.personal_data,
    queries.license_report,
    queries.frequent_lines,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="visitcast.llm", description="Corpus queries on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's, or local"
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("input", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new or empty folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if list_names(spark, args.output):
        parser.error(f"{args.output} is not empty")
    queries_by_name[args.query](spark, args.input).write.parquet(
        args.output, mode="append"
    )


if __name__ == "__main__":
    main()
