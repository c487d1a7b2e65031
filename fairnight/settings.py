"""Study configuration. The defaults cover one city over one year."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class StudyWindow:
    """The study period, from 00:00 on ``start`` to 00:00 on ``end``, inclusive."""

    start: date = date(2025, 4, 1)
    end: date = date(2026, 3, 31)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The study window starts on {self.start}, after its end on {self.end}"
            )


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds of the city, in degrees."""

    south: float = 40.45
    north: float = 40.95
    west: float = -74.30
    east: float = -73.65


@dataclass(frozen=True)
class Training:
    """Training parameters for the price models. Fold 0 is also the holdout set."""

    folds: int = 5
    seed: int = 42
    ridge_alpha: float = 1.0
    full_forest: bool = False

    def __post_init__(self) -> None:
        if self.folds < 2 or self.ridge_alpha <= 0:
            raise ValueError(
                "Training needs at least two folds and a positive ridge penalty"
            )


@dataclass(frozen=True)
class CandidateRule:
    """Minimum price residual quantile and rating for a listing to qualify as an undervalued candidate."""

    residual_quantile: float = 0.9
    min_rating: float = 4.8


@dataclass(frozen=True)
class Density:
    """DBSCAN parameters. A core point has at least ``min_points`` listings, including itself, within ``radius_km``."""

    radius_km: float = 0.8
    min_points: int = 5

    def __post_init__(self) -> None:
        if self.radius_km <= 0 or self.min_points < 1:
            raise ValueError(
                "Clustering needs a positive radius and at least one point per cluster"
            )


@dataclass(frozen=True)
class Study:
    """Top-level configuration that, together with the input data, determines the results."""

    window: StudyWindow = StudyWindow()
    city: BoundingBox = BoundingBox()
    training: Training = Training()
    candidates: CandidateRule = CandidateRule()
    density: Density = Density()
