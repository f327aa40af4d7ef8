import os

import pytest

from flightpulse.llm.queries import get_sentencepiece_model_path


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="session")
def model_path():
    return get_sentencepiece_model_path()
