"""Shared tokenizer model fixture for the corpus tests."""

import os

import pytest

from chainmood.llm.inputs import DEFAULT_MODEL_FILE


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
