"""Job configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows ``[start, start + size_ms)`` in event time.

    A window closes when an order arrives with an event time at least ``delay_ms`` past the window
    end. Orders that arrive for a closed window are late.
    """

    size_ms: int = 60_000
    delay_ms: int = 5_000

    def __post_init__(self) -> None:
        if self.size_ms <= 0:
            raise ValueError(f"size_ms must be positive, not {self.size_ms}")
        if self.delay_ms < 0:
            raise ValueError(f"delay_ms must not be negative, not {self.delay_ms}")


# Supported timestamp formats. Each accepts everything the previous one does, plus:
#   utc_only  2025-06-08T10:00:00.5Z
#   offset    2025-06-08T13:00:00.5+03:00
#   loose     2025-06-08T10:00:00.5, 20250608T100000Z, 2025-06-08 (UTC if no zone is given)
#   any_iso   2025-06-08 13:00+03, 2025-W23-7T10:00:00,5z, 2025-159T24:00 and the rest of ISO 8601
TIME_FORMATS = ("utc_only", "offset", "loose", "any_iso")

RULE_CHOICES = {
    "on_malformed": ("quarantine", "stand_in", "fail"),
    "on_bad_time": ("quarantine", "ingest_time"),
    "time_format": TIME_FORMATS,
}


@dataclass(frozen=True)
class OrderRules:
    """Rules for handling invalid order messages.

    An order without a country is always quarantined, since country is the grouping key.

    Attributes:
        on_malformed: quarantine the message, replace it with a placeholder order timestamped at
            ingestion (``stand_in``), or ``fail`` the run.
        on_bad_time: quarantine an order with no valid timestamp, or fall back to ``ingest_time``.
        time_format: the accepted timestamp format, one of ``TIME_FORMATS``.
        max_lead_ms: if set, quarantine orders whose event time exceeds their ingestion time by
            more than this. One such order would otherwise close every window up to its event time.
    """

    on_malformed: str = "quarantine"
    on_bad_time: str = "quarantine"
    time_format: str = "offset"
    max_lead_ms: int | None = None

    def __post_init__(self) -> None:
        for name, choices in RULE_CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )

    @property
    def refuse_only_missing_keys(self) -> bool:
        """Whether the only messages rejected are orders without a country."""
        is_lenient = (
            self.on_malformed == "stand_in" and self.on_bad_time == "ingest_time"
        )
        return is_lenient and self.max_lead_ms is None


MINUTE_WINDOWS = Windowing()
DAY_WINDOWS = Windowing(size_ms=86_400_000)

STRICT = OrderRules()
GUARDED = OrderRules(max_lead_ms=60_000)
LENIENT = OrderRules(on_malformed="stand_in", on_bad_time="ingest_time")
UTC_ONLY = replace(LENIENT, time_format="utc_only")


@dataclass(frozen=True)
class JobConfig:
    """Configuration for the totals job.

    Attributes:
        state_dir: shared directory for checkpoints, the quarantine table and the progress log.
            Reusing a directory resumes the job; a new one reads from the earliest message.
        bootstrap_servers: the Kafka brokers.
        folder: if set, topics are subdirectories of this folder and no broker is used. A topic
            given as an absolute path is used as is.
        trigger_seconds: the micro-batch trigger interval; the job runs until stopped. If None,
            process the available messages and exit.
        max_batch_messages: the maximum number of Kafka messages per micro-batch, so that a job
            with a large backlog checkpoints as it catches up. None means no limit.
        state_partitions: the number of partitions for window state; fixed on the first run.
            Defaults to at most one per core.
        kafka_options: extra Spark Kafka connector options, such as ``kafka.security.protocol``.
        replay_writers: the number of concurrent tasks that write an unthrottled replay to Kafka.
    """

    state_dir: str
    bootstrap_servers: str = "localhost:9092"
    folder: str | None = None
    orders_topic: str = "orders"
    output_topic: str = "processed-orders"
    group_id: str = "order-totals"
    windowing: Windowing = MINUTE_WINDOWS
    rules: OrderRules = LENIENT
    trigger_seconds: float | None = None
    max_batch_messages: int | None = None
    state_partitions: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    replay_writers: int = 1
