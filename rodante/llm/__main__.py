"""Run one corpus job on a data folder, and show or store its result."""

import argparse
from collections.abc import Sequence

from rodante.llm import queries
from rodante.session import build_session
from rodante.sources.tables import replace_table

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.license_statements,
        queries.personal_data,
        queries.simhash_groups,
        queries.shared_passages,
        queries.benchmark_contamination,
        queries.nearest_neighbours,
        queries.bpe_round_trip,
        queries.addressable_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"{name:25} {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="rodante.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="a Parquet folder or table:schema.name for the result"
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.data_dir)
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(30, truncate=40)


if __name__ == "__main__":
    main()
