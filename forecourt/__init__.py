"""Spark analytics for a used-car marketplace with third-party dealers and for its financing arm."""

from forecourt.period import Period
from forecourt.session import build_session
from forecourt.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "build_session"]
