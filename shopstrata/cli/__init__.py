"""Command-line interface. Every command prints its report, then exits with status 1 if anything failed."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopstrata.bronze.loader import LoadFailedError
from shopstrata.cli.arguments import build_parser
from shopstrata.session import build_session
