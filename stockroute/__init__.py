"""Supply-chain reporting and analytics for a distributor's ERP data, on Apache Spark."""

from stockroute.functions.workdays import Period
from stockroute.session import build_session
from stockroute.sources.erp import Erp

__all__ = ["Erp", "Period", "build_session"]
__version__ = "0.1.0"
