import numpy as np
import pytest

from tabflow.ml.features import Preprocessor
from tabflow.ml.training import TrainingTask

RINGS_TASK = TrainingTask("label", ["id"], Preprocessor(["x", "y", "colour"]))
LABELS = ["inner", "middle", "outer"]


@pytest.fixture(scope="session")
def rings(table):
    """Return three imbalanced classes in concentric rings, which are not linearly separable.

    The data includes missing values and an uninformative categorical feature.
    """
    rng = np.random.default_rng(12)
    points = rng.normal(size=(900, 2))
    classes = np.digitize(np.linalg.norm(points, axis=1), [0.8, 1.6])
    colours = rng.choice(np.array(["red", "blue", None]), 900)
    rows = [
        (index, None if index % 97 == 0 else x, y, colour, LABELS[label])
        for index, ((x, y), colour, label) in enumerate(
            zip(points.tolist(), colours, classes)
        )
    ]
    return table("id int, x double, y double, colour string, label string", rows)
