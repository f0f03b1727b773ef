"""Scoring rules that are parameters rather than data."""

from dataclasses import dataclass

MICROS = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Rule parameters of a standings run.

    missing_time_s: penalty in seconds for a result row without a time.
    time_prize_type: the prize type whose credits are time bonuses in seconds.
    with_laps: rank by lap-adjusted times.
    team_method: 'overall' sums each team's N best overall times, 'daily' sums
        the N best times of every stage.
    match_prize_type: also match placings to prizes on prize type.
    """

    missing_time_s: int = 32400
    time_prize_type: str = "Zeit"
    with_laps: bool = False
    team_method: str = "overall"
    match_prize_type: bool = False

    def __post_init__(self):
        if self.team_method not in ("overall", "daily"):
            raise ValueError(f"unknown team method {self.team_method!r}; use 'overall' or 'daily'")

    @property
    def missing_time_us(self) -> int:
        return self.missing_time_s * MICROS
