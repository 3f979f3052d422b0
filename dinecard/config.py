"""Domain constants of the dining report, gathered as one parameter object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Header keywords that identify the header row of a statement export
# (transaction time, transaction event, transaction amount).
HEADER_KEYWORDS = ("交易时间", "交易事件", "交易金额")

# Export header names bound to our columns: time, event, place, amount (yuan).
EXPORT_COLUMNS = {
    "交易时间": "txn_time",
    "交易事件": "event",
    "交易地点": "location",
    "交易金额（元）": "amount",
}

# Location substrings of non-dining places: building, swimming, printing,
# retail shop, card fee.
EXCLUDED_LOCATION_PARTS = ("楼", "游泳", "打印", "天猫", "学生卡成本")

# Events that count as spending: card-holder purchase, offline-code purchase.
SPENDING_EVENTS = ("持卡人消费", "离线码在线消费")

# Meal periods as left-closed windows of minute of day, in report order:
# breakfast 06:30-10:00, lunch 10:00-15:00, dinner 15:00-19:30,
# night snack 19:30-22:30.
MEAL_WINDOWS = (
    ("breakfast", 390, 600),
    ("lunch", 600, 900),
    ("dinner", 900, 1170),
    ("night_snack", 1170, 1350),
)

# Placeholder labels used by the report.
OTHER_LABEL = "other"
UNKNOWN_LABEL = "unknown"
NO_RECORD_LABEL = "no record"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the yearly report; the defaults describe the 2025 report."""

    year: int = 2025
    excluded_location_parts: tuple[str, ...] = EXCLUDED_LOCATION_PARTS
    spending_events: tuple[str, ...] = SPENDING_EVENTS
    meal_windows: tuple[tuple[str, int, int], ...] = MEAL_WINDOWS
    min_share_pct: int = 3
    min_visits: int = 3
    min_period_visits: int = 3
    header_keywords: tuple[str, ...] = HEADER_KEYWORDS
    header_min_match: int = 2
    header_scan_rows: int = 50
    export_columns: dict = field(default_factory=lambda: dict(EXPORT_COLUMNS))

    @property
    def meal_names(self) -> list[str]:
        return [name for name, _, _ in self.meal_windows]


DEFAULT_CONFIG = ReportConfig()
