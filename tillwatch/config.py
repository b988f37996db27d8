"""Configuration for screening thresholds and control charts."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Thresholds for the screening rules. A payment exactly at a threshold passes.

    Attributes:
        min_score: minimum cardholder score required to approve a payment.
        max_speed: maximum plausible travel speed between two payments, in km/s (0.25 is 900 km/h).
    """

    min_score: int = 200
    max_speed: float = 0.25

    def __post_init__(self) -> None:
        if not (math.isfinite(self.max_speed) and self.max_speed >= 0):
            raise ValueError(
                f"max_speed must be finite and not negative, got {self.max_speed}"
            )


@dataclass(frozen=True)
class ControlChart:
    """Parameters for a card's spending limit, or upper control limit (UCL).

    The limit is the mean of the card's last ``window`` genuine amounts plus ``factor`` times their
    population standard deviation. The factor is an integer so that the limit can be rounded exactly.
    """

    window: int = 10
    factor: int = 3

    def __post_init__(self) -> None:
        if not isinstance(self.window, int) or self.window < 1:
            raise ValueError(
                f"window must be a whole number of at least 1, got {self.window}"
            )
        if not isinstance(self.factor, int) or self.factor < 0:
            raise ValueError(
                f"factor must be a whole number of at least 0, got {self.factor}"
            )
