import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabscore.llm.tokens import DEFAULT_VOCABULARY
from tabscore.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """doc words keys size count start offset length spans kept digest pool notes host panel
    key payload original row stratum cutoffs n_words n_tokens component_id unwanted_id""".split()


@pytest.fixture(scope="session")
def cluttered(table):
    """Return a DataFrame factory that adds extra columns with conflicting names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return lambda schema, rows: table(schema, rows).withColumns(extra_columns)


@pytest.fixture(scope="session")
def documents(cluttered):
    return lambda rows: cluttered("doc_id bigint, text string", rows)


@pytest.fixture(scope="session")
def sample_texts(small_tables) -> dict[int, str]:
    docs_table = pq.read_table(table_path(small_tables, "documents"))
    return dict(zip(docs_table["doc_id"].to_pylist(), docs_table["text"].to_pylist()))


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
