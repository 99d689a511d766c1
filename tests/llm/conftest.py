from collections.abc import Callable

import pytest

from tests.llm.samples import table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}


@pytest.fixture
def corpus(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes a corpus and returns its path. Omitted tables are empty."""

    def write_corpus(documents=(), **tables) -> str:
        tables["documents"] = [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in documents
        ]
        for name, schema in SCHEMAS.items():
            table(spark, tables.get(name, []), schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus
