import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dailybars.llm.bpe import ByteBpe
from dailybars.llm.merging import tokenizer_path
from dailybars.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def byte_bpe() -> ByteBpe:
    return ByteBpe.load(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps text to token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
