"""A lakehouse that builds performance reports from broker exports of closed trades."""

from tallylake.session import build_session
from tallylake.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "build_session"]
