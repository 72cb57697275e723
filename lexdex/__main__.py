"""Command line: build a text index from a folder of text files, or look up one word.

    python -m lexdex build <input_folder> <output_folder> [--percent N] [--line-mode]
    python -m lexdex search <index_folder> <word>

``build`` writes word_counts/, stop_words/ and index/ as text (and withheld/
for documents whose names the text form cannot hold) into an output folder
that does not hold them yet; existing outputs are never replaced; ``--line-mode`` reads
files line by line in splits, for files too large to hold whole.  ``search`` prints the
result text for one word from an index/ folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException

from .plans.stored_jobs import full_text_run_folder, search_word_in_folder
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexdex")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="index a folder of text files")
    build.add_argument("input_folder")
    build.add_argument("output_folder")
    build.add_argument("--percent", type=int, default=1, help="stop rate, 0 to 100 (default 1)")
    build.add_argument("--line-mode", action="store_true", help="read files line by line (for very large files)")
    build.add_argument("--master", default="local[*]")
    search = sub.add_parser("search", help="look up one word in a text index folder")
    search.add_argument("index_folder")
    search.add_argument("word")
    search.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "build":
        try:
            withheld = full_text_run_folder(
                spark, args.input_folder, args.output_folder, args.percent, line_mode=args.line_mode
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            print(f"{args.output_folder} already holds outputs; choose a new output folder", file=sys.stderr)
            return 1
        for row in withheld.toLocalIterator():
            print(f"withheld {row.doc!r}: name holds a {row.reason}", file=sys.stderr)
    else:
        print(search_word_in_folder(spark, args.index_folder, args.word).first()["report"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
