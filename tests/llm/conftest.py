"""Small document tables; all texts, insults and credentials in these tests are made up."""

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

DOCUMENTS = "doc_id long, text string, source string, size string, doc string, line string, fingerprint string"


@pytest.fixture()
def documents(spark):
    """Builds documents from (doc_id, text, source), with extra columns whose names operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(*row, "s", "d", "l", "f") for row in rows], DOCUMENTS)

    return build
