import pytest

from tillmart.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tillmart.llm.tokenizing import read_vocabulary


@pytest.fixture(scope="session")
def byte_vocabulary():
    return read_vocabulary(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def word_vocabulary():
    return read_vocabulary(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_folder):
    return spark.read.parquet(f"{corpus_folder}/documents.parquet")
