import pytest
from hypothesis import settings

from starloom.llm import Tokenizer

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()
