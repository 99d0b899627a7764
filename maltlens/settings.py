"""Hyperparameters of the text model."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSettings:
    """Thresholds and sizes for fitting a model. The defaults match the production model.

    Attributes:
        min_reviews: Minimum number of reviews for a beer to be included in the model.
        min_rating: Minimum mean site rating for a beer to be included in the model.
        vocabulary_size: Maximum number of terms to keep, ranked by total count.
        components: Maximum number of latent components to keep.
        top_terms: Number of descriptive terms listed per beer.
        neighbours: Number of similar beers listed per beer.
        recall: Target recall of the nearest-neighbour search. 1 runs an exact search; lower values
            are approximate and far cheaper for millions of beers.
        scaling: "none" weights all components equally in cosine similarity; "sigma" weights each by
            its singular value.
    """

    min_reviews: int = 21
    min_rating: float = 3.0
    vocabulary_size: int = 7_500
    components: int = 500
    top_terms: int = 7
    neighbours: int = 5
    recall: float = 1.0
    scaling: str = "none"

    def __post_init__(self) -> None:
        for name in ("vocabulary_size", "components", "top_terms", "neighbours"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {self.recall}")
        if self.scaling not in ("none", "sigma"):
            raise ValueError(f"scaling must be none or sigma, not {self.scaling}")


PRODUCTION_SETTINGS = ModelSettings()

# Few enough components to inspect, plot and cluster manually.
OVERVIEW_SETTINGS = ModelSettings(components=15)

# For exploring all beers regardless of review count, where rare terms matter more.
EXPLORATION_SETTINGS = ModelSettings(
    vocabulary_size=262_144, components=100, top_terms=10
)
