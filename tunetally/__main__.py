"""Command-line entry point for `python -m tunetally` and `spark-submit`."""

import logging

from tunetally.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunetally").setLevel(logging.INFO)
    main()
