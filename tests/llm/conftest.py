import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from hailyard.plans import hot_keys
from tests.compare import get_formatted_plan


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def as_if_large(no_broadcast, monkeypatch):
    """Simulate large tables: disable automatic broadcast joins, and detect and salt every hot key."""
    monkeypatch.setattr(hot_keys, "SAMPLE", 1.0)


@pytest.fixture
def plan_nodes():
    """Yield a function that lists the node types in a result's plan and in the plans of all intermediate writes."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield lambda df: " ".join(
            set(
                re.findall(
                    r"^\(\d+\) (\w+)", "\n".join([*plans, get_formatted_plan(df)]), re.M
                )
            )
        )
