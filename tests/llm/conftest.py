import io
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from hemoline.llm.corpus import read_table


class SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, value):
        reduced = super().reducer_override(value)
        if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not value.__module__.startswith(
                "hemoline"
            ), f"executors must import {value}"
        return reduced


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    def dumps(_, value):
        buffer = io.BytesIO()
        SelfContainedPickler(buffer).dump(value)
        return buffer.getvalue()

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps)


@pytest.fixture(scope="session")
def sample_docs(spark, small_data):
    return read_table(spark, small_data, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return dict(sample_docs.select("doc_id", "text").collect())
