from __future__ import annotations

import pytest
from pyspark.sql import Row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    """Write small tables and return the folder that holds them."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def document(doc_id, text, source="a"):
    return Row(doc_id=doc_id, text=text, lang=None, source=source, n_chars=len(text or ""))
