from __future__ import annotations

from collections.abc import Callable

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS

# Disable Hypothesis deadlines because timings are unreliable while the Spark JVM competes for CPU.
settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "bits block bucket component_id count digest ids kept key length n_bytes n_links node offset own place position "
    "probability rank row_number score shard site slot spans start text_hash _word a.b"
).split()


@pytest.fixture(scope="session")
def cluttered(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a DataFrame factory like `table` that adds extra columns to test for name collisions."""
    return lambda schema, rows: table(schema, rows).select(
        "*", *(lit("x").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def odd_docs(cluttered: Callable[..., DataFrame]) -> DataFrame:
    rows = [
        (doc_id, text, *[(None, None, None), ("en", "web", 1)][(doc_id or 0) % 2])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    return cluttered(DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="session")
def no_docs(cluttered: Callable[..., DataFrame]) -> DataFrame:
    return cluttered(DOCUMENTS_SCHEMA, [])
