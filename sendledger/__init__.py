"""Campaign reporting and revenue attribution on Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` reads and writes tables, ``jobs`` and ``streaming`` keep published tables
up to date, and ``plans`` wires all of them to a set of input tables.
"""

from sendledger.config import ChannelRules, CountryRules, ReportConfig
from sendledger.session import build_session

__all__ = ["ChannelRules", "CountryRules", "ReportConfig", "build_session"]
