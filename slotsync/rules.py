"""Business rules of the refresh, with the values the planning team uses."""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Whole-value product renames applied to Build Product before anything else.
DEFAULT_ALIASES = MappingProxyType({
    "AOI FINE HT": "LUMINA HP",
    "AOI FINE": "LUMINA HS",
    "LUMINA HT": "LUMINA HP",
})

# Machine models that are never scheduled (matched exactly, after renaming).
DEFAULT_DENYLIST = (
    "ULTRA DIMENSION 1000", "VERIWIDE-A", "VERIFINE-A", "DIMENSION 6",
    "VERISMART-A", "ULTRA VERIFINE-A", "VERIWIDE", "ULTRA DIMENSION 800 AOI",
    "ULTRA DIMENSION 700 AOI", "APEIRON 800SBS", "TORNADO",
    "TITANIUM 900", "CASTOR TOOL", "ULTRA PERFIX 500 P",
    "VERISMART", "AIM 600", "ULTRA DIMENSION LV", "APEIRON 800XT",
)


@dataclass(frozen=True)
class Rules:
    """Parameters of one refresh.

    ``division`` and ``product_type`` define the planning scope, compared
    exactly. ``quarters_ahead`` sets the horizon end: the horizon runs from the
    current calendar quarter to the same quarter ``quarters_ahead // 4`` years
    later, inclusive (nine quarters for the default 8). ``on_bad_label``
    decides what an unreadable quarter year does: ``'error'`` fails the run
    before anything is written, ``'coerce'`` reads the year as 0 so the row
    falls outside the horizon.
    """

    division: str = "PCB"
    product_type: str = "Tool"
    aliases: Mapping[str, str] = field(default_factory=lambda: DEFAULT_ALIASES)
    denylist: tuple[str, ...] = DEFAULT_DENYLIST
    quarters_ahead: int = 8
    on_bad_label: str = "error"

    def __post_init__(self) -> None:
        if self.on_bad_label not in ("error", "coerce"):
            raise ValueError(f"on_bad_label must be 'error' or 'coerce', not {self.on_bad_label!r}")


DEFAULT_RULES = Rules()
