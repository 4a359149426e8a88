import pytest

from dealwright.llm.pii import fit_tagger
from dealwright.llm.pii_examples import generate_training_examples


@pytest.fixture(scope="session")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


@pytest.fixture(scope="session")
def small_corpus(sample_data) -> str:
    return str(sample_data / "sf0.001")
