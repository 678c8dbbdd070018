"""Order-stream analytics on Spark: decode order messages, aggregate by window and replay files."""

from ordertide.config import (
    GUARDED,
    LENIENT,
    STRICT,
    UTC_ONLY,
    JobConfig,
    OrderRules,
    Windowing,
)

__all__ = [
    "GUARDED",
    "LENIENT",
    "STRICT",
    "UTC_ONLY",
    "JobConfig",
    "OrderRules",
    "Windowing",
]
