import pytest

from obsmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from obsmart.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins so that tests use the same join strategy as large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
