"""Run a corpus job on a data folder."""

from __future__ import annotations

import argparse

from stowline.llm import jobs
from stowline.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.personal_data,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.document_shards,
    jobs.nearest_vectors,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="stowline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    with build_session() as spark:
        result = args.job(spark, args.data)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
