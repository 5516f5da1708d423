"""Pipeline configuration: validation rules, watermark delay and the overheating threshold."""

from dataclasses import dataclass

from gaugeline.schemas import BRONZE

# The states a machine can report.
STATUSES = ("running", "idle", "error")

# Overheating threshold in degrees Celsius. Only temperatures strictly above it count.
OVERHEAT_LIMIT = 85.0


@dataclass(frozen=True)
class Rules:
    """Validation rules for readings, in addition to requiring a machine id and a parseable timestamp.

    Sensor ranges are inclusive. `lower_status` and `trim_status` lowercase and trim the status before validation.
    `extra` adds custom rules as (name, SQL condition) pairs over the machine id, the sensors and `event_time`.
    """

    temperature: tuple[float, float] = (-20.0, 150.0)
    humidity: tuple[float, float] = (0.0, 100.0)
    vibration: tuple[float, float] = (0.0, 50.0)
    statuses: tuple[str, ...] = STATUSES
    lower_status: bool = True
    trim_status: bool = False
    extra: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        for low, high in (self.temperature, self.humidity, self.vibration):
            if not low <= high:
                raise ValueError(
                    f"the range {low}..{high} is empty, so every reading would be rejected"
                )
        rule_names = [*BRONZE.names, *(name for name, _ in self.extra)]
        if len(set(rule_names)) < len(rule_names) or not all(
            name.isidentifier() for name in rule_names
        ):
            raise ValueError(
                f"every rule needs a one-word name of its own, but the names are {rule_names}"
            )


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Configuration for a workspace's bronze, silver and gold processing.

    `delay_seconds` is the watermark delay: a one-minute window closes once a reading that far past its end is seen.
    `max_files_per_batch` splits a backlog into smaller micro-batches for bronze and silver. Stateful streams always
    process all pending input, so it does not affect results. `quarantine` copies rejected readings to a separate table.

    Bronze tracks landed files up to `max_file_age_days` older than the newest; older files are reported, not ingested.
    `archive_landing` moves ingested unbatched files to `ingested/`, which keeps listing the landing folder fast.
    `compress_landing` gzips the JSON files that a scheduled run itself writes to the landing folder.
    """

    rules: Rules = DEFAULT_RULES
    overheat_limit: float = OVERHEAT_LIMIT
    delay_seconds: int = 120
    max_files_per_batch: int | None = None
    quarantine: bool = False
    max_file_age_days: int = 30
    archive_landing: bool = False
    compress_landing: bool = True

    def __post_init__(self) -> None:
        if self.delay_seconds < 0:
            raise ValueError("delay_seconds must not be negative")

    @property
    def delay(self) -> str:
        """The watermark delay as an interval string for `withWatermark`."""
        return f"{self.delay_seconds} seconds"


DEFAULT_SETTINGS = Settings()
