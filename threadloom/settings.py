"""Settings and default values for a topic study."""

from __future__ import annotations

from dataclasses import dataclass

NOISE_TOPIC = -1
DELETED_AUTHOR = "[deleted]"

# Quality filter thresholds. A post must exceed all of them to pass.
MIN_TEXT_LENGTH = 20
MIN_SCORE = 20
MIN_COMMENTS = 10

# Top-N limits for rankings in reports.
TOP_TERMS = 50
TOP_COMMUNITIES = 40

MONTHS = ("2020-05", "2020-06")
STUDIED_COMMUNITY = "SaveQuillmereDocks"
PCA_COMPONENTS = 50
MAX_FIT_SAMPLE = 4_000_000
SEED = 42


@dataclass(frozen=True)
class EventWindow:
    """A time range in epoch seconds. Both bounds are exclusive."""

    after: int = 1590425826
    before: int = 1592006399


@dataclass(frozen=True)
class Selection:
    """The posts to include in a study: all posts or only the ``engaged`` ones, sliced in ``num`` order."""

    engaged: bool = False
    start: int = 0
    stop: int | None = None
    step: int = 1


@dataclass(frozen=True)
class LayoutSettings:
    """UMAP layout parameters.

    The ``epochs`` of gradient descent are split across ``passes``, and graph blocks synchronize their positions
    between passes. If ``pca_components`` is positive, the vectors are first reduced with PCA. If ``sample_size``
    is set, the layout is fitted on a sample of that size and the remaining vectors are projected into it.
    """

    neighbors: int = 60
    dimensions: int = 5
    min_dist: float = 0.01
    epochs: int = 200
    passes: int = 8
    pca_components: int = 0
    sample_size: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.neighbors < 2 or self.dimensions < 1 or self.min_dist < 0:
            raise ValueError(
                "a layout needs two neighbours, one dimension and a minimum distance of 0 or more"
            )
        if not 1 <= self.passes <= self.epochs:
            raise ValueError("passes must lie between 1 and the number of epochs")
        if self.sample_size is not None and self.sample_size < 1:
            raise ValueError("sample_size must be positive")
        if self.seed < 0:
            raise ValueError("seed must not be negative")


@dataclass(frozen=True)
class ClusterSettings:
    """HDBSCAN clustering parameters.

    Density is measured by the distance to the ``min_samples``-th nearest neighbour, counting the point itself.
    Only clusters of ``min_size`` to ``max_size`` points can become topics.
    """

    min_samples: int = 75
    min_size: int = 200
    max_size: int = 10_000

    def __post_init__(self) -> None:
        if self.min_samples < 1 or self.min_size < 2 or self.max_size < self.min_size:
            raise ValueError(
                "clustering needs min_samples >= 1 and 2 <= min_size <= max_size"
            )
