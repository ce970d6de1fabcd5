import pytest
import tiktoken

from prevalens.llm.bpe_encoder import SPLIT_PATTERN
from prevalens.llm.queries import load_multilingual_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="session")
def expected_ids(ranks):
    """Return a function that encodes a text into reference token ids using tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
