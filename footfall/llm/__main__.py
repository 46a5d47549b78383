"""Run one corpus plan on a folder of tables and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from footfall.llm.plans import PLANS
from footfall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line."""
    parser = argparse.ArgumentParser(prog="footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "tables", help="folder with documents, labels, benchmark and pages"
        )
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(args.plan.__name__), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
