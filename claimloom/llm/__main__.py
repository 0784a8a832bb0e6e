"""Run one corpus operator on the tables of a data folder and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from claimloom.llm import plans
from claimloom.session import build_session

_PLANS = {
    plan.__name__: plan
    for plan in (
        plans.html_extraction,
        plans.quality_classifier,
        plans.lm_scoring,
        plans.jaccard_join,
        plans.suffix_array_dedup,
        plans.substring_dedup,
        plans.decontamination,
        plans.approximate_neighbours,
        plans.sequence_packing,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    parser = ArgumentParser(prog="python -m claimloom.llm", description=__doc__)
    parser.add_argument("plan", choices=_PLANS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--save", required=True, help="new folder for the result")
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
    )
    args = parser.parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    _PLANS[args.plan](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
