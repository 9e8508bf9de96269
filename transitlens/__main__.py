"""Command line: ``python -m transitlens refresh INPUT_FOLDER OUTPUT_FOLDER``.

Rebuilds the bike, checkpoint and crossing series from the feeds in
``INPUT_FOLDER`` and writes them as single date-ordered files under
``OUTPUT_FOLDER``; stops with an error when no input folder is given.
"""

from __future__ import annotations

import argparse
import sys

from transitlens.plans.refresh import multi_feed_refresh
from transitlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transitlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the bike, checkpoint and crossing series")
    refresh.add_argument("input_folder")
    refresh.add_argument("output_folder")
    args = parser.parse_args(argv)
    spark = build_session("transitlens-refresh")
    counts = multi_feed_refresh(spark, args.input_folder, args.output_folder)
    for row in counts.orderBy("series").collect():
        print(f"{row['series']}: {row['rows']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
