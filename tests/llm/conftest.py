"""Edge-case and empty DataFrame fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tillwatch.storage.scratch import materialize


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    return materialize(create_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return materialize(create_documents_df(spark, []))
