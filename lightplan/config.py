"""Weights, thresholds and options of the lighting plan, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Factor names accepted in ``PlanConfig.factors``; "light price" is the
# spelling used by older configurations and means the same as "light_price".
KNOWN_FACTORS = ("event", "light_price", "moon", "snow", "rain", "cloud")
FACTOR_ALIASES = {"light price": "light_price", "events": "event"}

# Rain bands in mm per hour: below each bound the score is the paired value,
# at or above the last bound the score is 1.
RAIN_BANDS = ((0.5, 0.0), (2.5, 0.2), (7.6, 0.4), (15.0, 0.6), (30.0, 0.8))

# Lunar phase names and the multiplier applied to moonlight.
PHASE_MULTIPLIER = {
    "New Moon": 1,
    "First Quarter": 2,
    "Third Quarter": 2,
    "Full Moon": 3,
}


@dataclass(frozen=True)
class PlanConfig:
    """Parameters of one planning job.

    ``factors`` lists the enabled intensity terms; the event term is always
    applied. ``base_intensity`` is the usual full intensity in percent.
    Snow is looked for in the ``snow_lookback_rows`` weather rows before an hour,
    or in ``snow_lookback_hours`` if that is set. ``moon_rule`` says which hours
    count as moonlit: ``down`` are those between moonset and moonrise of a day, as
    in earlier plans; ``above_horizon`` are those in which the moon is up.
    ``sample_k`` plans with at most so many events per zone and day, chosen by
    ``sample_seed``; by default with all. With ``in_time``, each run is planned only
    from the rows that had arrived by its ``run_time``.
    """

    factors: tuple[str, ...] = KNOWN_FACTORS
    base_intensity: float = 100.0
    event_boost: float = 20.0
    factor_weight: float = 10.0
    moon_weight: float = 0.33
    snow_lookback_rows: int = 72
    snow_lookback_hours: int | None = None
    snow_max_mean_celsius: float = 10.0
    moon_rule: str = "down"
    run_time: str = "20:30"
    lamp_kw: float = 0.1
    co2_kg_per_kwh: float = 0.5
    hours_per_slot: float = 1.0
    price_history_days: int = 30
    price_split_seed: int = 42
    price_test_share: float = 0.2
    sample_k: int | None = None
    sample_seed: int = 7
    in_time: bool = False
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if self.moon_rule not in ("down", "above_horizon"):
            raise ValueError(f"unknown moon rule {self.moon_rule!r}")
        normalised = []
        for name in self.factors:
            key = FACTOR_ALIASES.get(name, name)
            if key not in KNOWN_FACTORS:
                raise ValueError(f"unknown factor {name!r}; known: {KNOWN_FACTORS}")
            normalised.append(key)
        object.__setattr__(self, "factors", tuple(dict.fromkeys(normalised)))

    def enabled(self, factor: str) -> bool:
        return factor == "event" or factor in self.factors
