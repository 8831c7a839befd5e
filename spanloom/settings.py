"""Job parameters, and the Spark settings that tune physical plans without changing results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from spanloom.functions import attributes


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows on span start time.

    A window closes when a span arrives that starts at least ``grace_ms`` after the window ends.
    Clock skew on one host can therefore close windows early for all hosts. If ``max_lead_ms`` is
    set, the event time used to close windows is capped at broker append time plus ``max_lead_ms``.
    """

    size_ms: int = 4_000
    grace_ms: int = 2_000
    max_lead_ms: int | None = None

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.grace_ms < 0:
            raise ValueError(
                f"size_ms must be positive and grace_ms not negative: {self}"
            )

    @property
    def lifetime_ms(self) -> int:
        """Event-time duration from the start of a window until it closes."""
        return self.size_ms + self.grace_ms


@dataclass(frozen=True)
class AttributeKeys:
    """Attribute keys for a span's operation, host and app, in order of precedence."""

    operation: tuple[str, ...] = (attributes.OPERATION,)
    host: tuple[str, ...] = (attributes.HOST,)
    app: tuple[str, ...] = (attributes.APP,)

    def __post_init__(self) -> None:
        for keys in (self.operation, self.host, self.app):
            if isinstance(keys, str) or not keys:
                raise ValueError(
                    f"each field needs a tuple of one or more keys: {self}"
                )


# Some agents report their host under host_name.
LENIENT_KEYS = AttributeKeys(host=(attributes.HOST, attributes.HOST_FALLBACK))


@dataclass(frozen=True)
class IntSetting:
    """An integer read from the session's configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count above which a key is treated as a hot key and split across tasks to mitigate skew.
HOT_KEY_ROWS = IntSetting("spark.spanloom.hotKeyRows", 50_000)

# Inputs up to this on-disk size may be broadcast and skip hot key detection.
SMALL_INPUT_BYTES = IntSetting("spark.spanloom.smallInputBytes", 10 * 2**20)

# On-disk bytes per task for shuffles that sort their rows, which are much larger in memory.
SORT_BYTES_PER_TASK = IntSetting("spark.spanloom.sortBytesPerTask", 2 * 2**20)

# On-disk bytes per core that each micro-batch reads when a stored log is replayed as a stream.
REPLAY_BYTES_PER_CORE = IntSetting("spark.spanloom.replayBytesPerCore", 32 * 2**20)

# On-disk bytes per core above which a streaming job processes its backlog in chunks of this size.
STEP_BYTES_PER_CORE = IntSetting("spark.spanloom.stepBytesPerCore", 128 * 2**20)
