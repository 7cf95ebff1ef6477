"""Arithmetic on UTC TIMESTAMP_NTZ values that is independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_seconds(seconds: str) -> str:
    """Convert ``seconds`` since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + INTERVAL '1' SECOND * {seconds})"


def epoch_micros(timestamp: str) -> str:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def month_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the first day of its calendar month."""
    return f"trunc(CAST({timestamp} AS DATE), 'MONTH')"
