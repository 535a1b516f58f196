"""The blood bank's reporting rules. Functions take these as defaults that callers may override."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from hemoline.functions.bands import Bands

MIN_DONOR_AGE = 18
MAX_DONOR_AGE = 65

# Placeholder ID shared by all unregistered donors.
WALK_IN_ID = "00000000"

# Blood has a shelf life of 21 to 49 days. The upper bound is also the state map's window.
SHORT_SHELF_LIFE_DAYS = 21
WINDOW_DAYS = 49
TREND_MONTHS = 15

# Minimum recovery period between a donor's donations.
MIN_DONATION_INTERVAL_DAYS = 56

DAILY_RUN_TIME = "16:00"
ACCEPTED_STATUS = 200

BLOOD_TYPES = ("a", "b", "o", "ab")
BLOOD_COLUMNS = tuple(f"blood_{blood_type}" for blood_type in BLOOD_TYPES)
DONOR_TYPE_COLUMNS = ("donations_new", "donations_regular", "donations_irregular")
CORE_COUNTS = ("daily", *BLOOD_COLUMNS)
ALL_COUNTS = (*CORE_COUNTS, *DONOR_TYPE_COLUMNS)

# Edges and labels of the published lifetime donation bands. They are kept as published so
# that figures stay comparable, even though a count of seven falls in the "8+" band.
FREQUENCY_BANDS = Bands(
    edges=(1, 2, 4, 7, math.inf),
    labels=("New Donor", "2-3 Donations", "4-7 Donations", "8+ Donations"),
)

# Edges and labels of the published age bands. Lower bounds are exclusive, so "17-24" is 18 to 24.
AGE_BANDS = Bands(
    edges=(17, 24, 29, 34, 39, 44, 49, 54, 59, 65),
    labels=(
        "17-24",
        "25-29",
        "30-34",
        "35-39",
        "40-44",
        "45-49",
        "50-54",
        "55-59",
        "60-65",
    ),
    closed="right",
)

# Maps each age band to its column in the first-time donor table.
NEW_DONOR_COLUMNS = {
    label: "age_" + label.replace("-", "_") for label in (*AGE_BANDS.labels, "other")
}


@dataclass(frozen=True)
class MapLayout:
    """Configuration that maps boundary file features to states and map panels."""

    left_out: tuple[int, ...] = ()
    renamed: Mapping[int, str] = field(default_factory=dict)
    panels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    main_panel: str = "main"


STATE_MAP = MapLayout(
    left_out=(1, 10),
    renamed={0: "Velmora"},
    panels={"capital": ("Velmora",), "islands": ("Ossuvane", "Tirrowen")},
)


@dataclass(frozen=True)
class ReportSettings:
    """Configurable settings for the four daily reports. Band labels are fixed.

    ``frequency_edges`` are the inclusive lower bounds of the four frequency bands. ``age_edges``
    define the age bands, each with an exclusive lower bound and an inclusive upper bound.
    """

    window_days: int = WINDOW_DAYS
    trend_months: int = TREND_MONTHS
    max_age: int = MAX_DONOR_AGE
    frequency_edges: Sequence[float] = FREQUENCY_BANDS.edges[:-1]
    age_edges: Sequence[float] = AGE_BANDS.edges
    layout: MapLayout = field(default_factory=lambda: STATE_MAP)

    @property
    def frequency_bands(self) -> Bands:
        """The lifetime donation bands defined by ``frequency_edges``."""
        return replace(FREQUENCY_BANDS, edges=(*self.frequency_edges, math.inf))

    @property
    def age_bands(self) -> Bands:
        """The age bands defined by ``age_edges``."""
        return replace(AGE_BANDS, edges=tuple(self.age_edges))
