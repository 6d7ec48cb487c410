import pytest

from sparkmart.llm.bpe import load_tokenizer
from tests.llm.corpus import tiktoken_encoding


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def expected_ids():
    """Return ``expected_ids(text)``, which computes reference token IDs with tiktoken."""
    encoding = tiktoken_encoding()
    return lambda text: encoding.encode_ordinary(text or "")
