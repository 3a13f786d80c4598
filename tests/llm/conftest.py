"""Fixtures for the corpus operator tests."""

import pytest

from shelfmetrics.llm import queries
from shelfmetrics.session import create_local_df


@pytest.fixture
def table(spark):
    """Return a factory for three-partition DataFrames, with optional columns that collide with operator internals."""

    def create_df(rows, schema: str, colliding_columns: str = ""):
        df = create_local_df(spark, rows, schema).repartition(3)
        return df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in colliding_columns.split())
        )

    return create_df


@pytest.fixture(scope="session")
def byte_vocabulary():
    return queries.vocabulary("byte_bpe_50k")


@pytest.fixture(scope="session")
def word_vocabulary():
    return queries.vocabulary("word_bpe_49k")
