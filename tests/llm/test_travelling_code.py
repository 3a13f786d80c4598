"""Tests that task closures are serialized by value, so executors do not need the package installed."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col

from shelfmetrics.llm import queries
from shelfmetrics.llm.derivatives import derive_records
from shelfmetrics.llm.negatives import NegativeMiner
from shelfmetrics.llm.repair import audit_repair, plan_repair
from shelfmetrics.llm.warc import read_warc, write_warc
from shelfmetrics.session import new_scratch_path


class PackageBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith(
            "shelfmetrics"
        ), f"a task would import {name} from {module}"
        return super().find_class(module, name)


def repairs(spark, folder):
    return audit_repair(plan_repair(queries.read(spark, folder, "conversations")))


def negatives(spark, folder):
    return NegativeMiner().mine(
        queries.read(spark, folder, "embeddings"), col("vec_id") % 50 == 0
    )


def derivatives(spark, folder):
    return write_warc(
        derive_records(read_warc(spark, folder)), new_scratch_path(spark, "derived")
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.token_shard_index,
        queries.packing_layout,
        queries.document_languages,
        queries.embedding_duplicates,
        queries.document_duplicates,
        queries.embedding_neighbours,
        queries.document_perplexities,
        queries.bpe_round_trips,
        repairs,
        negatives,
        derivatives,
    ],
)
def test_tasks_deserialize_without_importing_package(spark, data_dir, monkeypatch, job):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(self, obj: object) -> bytes:
        pickled = original_dumps(self, obj)
        # Large closures are pickled first and then sent as a broadcast handle, so skip the handle.
        if not isinstance(obj, Broadcast):
            payloads.append(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    job(spark, str(data_dir / "sf0.001"))
    assert [
        PackageBlockingUnpickler(io.BytesIO(payload)).load() for payload in payloads
    ]
