import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Folder with the tokenizers' vocabulary files; taken from TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
