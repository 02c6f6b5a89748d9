import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from freightdock.llm.queries import TOKENIZER_FILE
from freightdock.llm.tokens import Vocabulary
from tests.llm.helpers import make_documents_df, generate_text


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that gets a document's expected token ids directly from the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def odd_rows():
    """Return synthetic (id, text) edge cases: null, empty, duplicate, very long and mixed-script."""
    rng = random.Random(1)
    return [
        *(
            (doc_id, generate_text(rng, rng.randint(1, 300)))
            for doc_id in range(10, 90)
        ),
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (None, "no id"),
            (None, None),
            (-4, "Ёж 🦔\x00é"),
        ],
        *[(5, "twice the same"), (5, "twice the same"), (5, "one id, another text")],
        (2**62, generate_text(rng, 70_000)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as tuples."""

    def read_columns(table, *columns):
        arrow_table = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    return read_columns
