"""Business settings and thresholds. Product, staff and channel mappings are stored as data; see ``rules``."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import date

# Finance report channels, in column order. Ties are broken in favor of the earlier channel.
BUCKETS = (
    "Facebook",
    "Sale Page",
    "Shopee",
    "Line OA",
    "Tiktok",
    "Lazada",
    "Instagram",
    "CRM",
    "Other",
)
# Sentinel bucket value for the report's daily total.
DAY_TOTAL = "__TOTAL__"


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. Override defaults by field name in a ``settings.json`` next to the input tables."""

    vat_rate: float = 0.07
    business_day_start_hour: int = 1
    # Day cutoff hour used to derive the order date at load time. Stored orders keep their existing dates.
    order_day_start_hour: int = 0
    strict_country_code: bool = False
    # Partition granularity: "month", or "day" if daily volume justifies it. Only read when a store is created.
    partition_by: str = "month"

    # Revenue reconciliation: a toggle for each layer, and the last order date it covers.
    use_settlements: bool = True
    settle_until: date = date(2026, 5, 31)
    settled_platforms: tuple[str, ...] = ("Shopee", "Lazada", "Tiktok", "Tiktok Shop")
    use_calibration: bool = True
    calibrate_until: date = date(2026, 6, 30)
    ratio_cap: float | None = None
    keep_settled_amounts: bool = False
    use_cancel_amounts: bool = True

    # Data quality. If ``recent_days`` is 0, all history counts as recent.
    recent_days: int = 90
    active_source_days: int = 21
    live_sources: tuple[str, ...] = ("chat", "warehouse", "marketplace")
    historical_until: date = date(2026, 7, 31)
    samples_per_rule: int = 5
    logged_per_rule: int = 200

    # Reporting.
    teams: tuple[str, ...] = ("admin", "crm", "telesales")
    pages: tuple[str, ...] = (
        "fb_main",
        "fb_garden",
        "fb_kitchen",
        "fb_studio",
        "ig",
        "line_main",
        "line_club",
    )
    main_page: str = "fb_main"
    # Write a BOM so that spreadsheet programs decode the Thai text in customer and issue files correctly.
    byte_order_mark: bool = False

    # Shipping.
    fixed_price: int = 300
    telesales_code: str = "S18"
    telesales_seller: str = "telesales desk"

    @property
    def vat_factor(self) -> float:
        return 1 + self.vat_rate

    def without_reconciliation(self) -> Settings:
        """Return a copy with all automatic reconciliation layers disabled. Manual overrides still apply."""
        return replace(
            self, use_settlements=False, use_calibration=False, use_cancel_amounts=False
        )

    def without_run_options(self) -> Settings:
        """Return a copy that clears the per-run options, which don't affect revenue or marts for stored orders."""
        return replace(
            self, order_day_start_hour=0, recent_days=0, byte_order_mark=False
        )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse overrides from a JSON object. Dates are ISO strings, and unknown keys raise ``ValueError``."""
        overrides = {}
        for name, value in json.loads(text).items():
            if name not in cls.__dataclass_fields__:
                raise ValueError(f"unknown setting {name!r}")
            if isinstance(getattr(cls, name), date):
                value = date.fromisoformat(value)
            overrides[name] = tuple(value) if isinstance(value, list) else value
        return cls(**overrides)
