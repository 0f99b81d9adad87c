"""Run as ``python -m millrace.llm``, or pass this file to ``spark-submit``."""

import sys

from millrace.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
