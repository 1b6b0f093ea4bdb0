"""Configuration for incident validation."""

from dataclasses import dataclass, field
from datetime import date

from blotter.vocabulary import MISSING_MARKERS, MONTH_NAMES, YES_FLAGS


@dataclass(frozen=True)
class CleaningSpec:
    """Settings for the cleaning rules. Pin ``as_of_year`` to keep a run reproducible in later years."""

    as_of_year: int = field(default_factory=lambda: date.today().year)
    lookback_years: int = 20
    markers: tuple[str, ...] = MISSING_MARKERS
    month_names: tuple[str, ...] = MONTH_NAMES
    yes_flags: tuple[str, ...] = YES_FLAGS

    @property
    def years(self) -> range:
        """The valid years: ``as_of_year`` and the ``lookback_years`` years before it."""
        return range(self.as_of_year - self.lookback_years, self.as_of_year + 1)
