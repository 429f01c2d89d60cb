"""Change data capture on Spark: decode change feeds, maintain replicas and monitor captures."""

from rowtide.session import build_session

__all__ = ["build_session"]
