"""Command-line entry point."""

import logging
import sys

from starloom.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    sys.exit(main(sys.argv[1:]))
