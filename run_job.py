"""Start script: runs a job of the package by name, see ``tallyho.cli``."""

import sys

from tallyho.cli import main

if __name__ == "__main__":
    sys.exit(main())
