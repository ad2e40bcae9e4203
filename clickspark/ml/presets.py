"""Preset learners and hyperparameter grids."""

from dataclasses import replace

from clickspark.ml.boosting import AdaBoost, GradientBoosting
from clickspark.ml.extra_trees import ExtraTrees
from clickspark.ml.random_forest import RandomForest
from clickspark.ml.selection import Candidate, grid
from clickspark.ml.splitting import LeafParams

SUBSAMPLED_NUM_TREES = 1200
WEIGHTED_NUM_TREES = 100

EXTRA_TREES = ExtraTrees(trees=32)
RANDOM_FOREST = RandomForest(trees=32)
ADABOOST = AdaBoost(trees=32)
GRADIENT_BOOSTING = GradientBoosting(trees=32, max_depth=3, rate=0.8)

SUBSAMPLED_BOOSTING = GradientBoosting(
    trees=SUBSAMPLED_NUM_TREES,
    max_depth=4,
    rate=0.1,
    row_share=0.9,
    input_share=0.7,
    leaves=LeafParams(l1=0.04),
)

WEIGHTED_BOOSTING = GradientBoosting(
    trees=WEIGHTED_NUM_TREES,
    max_depth=6,
    rate=0.15,
    row_share=0.9,
    positive_weight=354,
    leaves=LeafParams(
        l1=1e-7, l2=1000, max_step=20, min_weight=5, min_rows=150, max_leaves=15
    ),
)

# Stop the weighted booster early after this many rounds without improvement in validation AUC.
PATIENCE = 50

GRADIENT_BOOSTING_GRID = grid(
    "gradient_boosting", GRADIENT_BOOSTING, trees=[16, 32], rate=[0.8, 1.0]
)


def weighted_boosting(trees: int) -> GradientBoosting:
    """Return the class-weighted booster with the given maximum number of trees."""
    return replace(WEIGHTED_BOOSTING, trees=trees)


def subsampled_grid(trees: int = SUBSAMPLED_NUM_TREES) -> tuple[Candidate, ...]:
    """Return a single-candidate grid for the large subsampled ensemble."""
    return grid("subsampled_boosting", SUBSAMPLED_BOOSTING, trees=[trees])


def family_grids(long_trees: int = SUBSAMPLED_NUM_TREES) -> tuple[Candidate, ...]:
    """Return the eleven grid search candidates across all five model families."""
    return (
        *grid("extra_trees", EXTRA_TREES, trees=[16, 32]),
        *grid("random_forest", RANDOM_FOREST, trees=[16, 32]),
        *grid("adaboost", ADABOOST, trees=[16, 32]),
        *GRADIENT_BOOSTING_GRID,
        *subsampled_grid(long_trees),
    )
