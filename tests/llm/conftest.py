import pytest

from skyledger.llm.encoder import resolve_tokenizer_path
from skyledger.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from skyledger.operators import skew


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER], scope="session")
def tokenizer_file(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture
def as_if_large(monkeypatch, many_partitions) -> None:
    """Simulate large data by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
