"""Digests of id sets, for comparing groups of any size without loading a whole group into memory."""

from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tillmart.llm import ragged
from tillmart.llm.tasks import Batches, map_batches

EMPTY_DIGEST = sha256().hexdigest()
_GROUP_BATCH_SIZE = 8192


def compute_id_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Compute the hex ``sha256`` of the ascending, comma-joined ids for each binary ``key_col`` value.

    Ids are sorted and serialized in range partitions, which spreads a large group across tasks.
    SHA-256 itself cannot be parallelized, so one task hashes a group's serialized runs incrementally.
    Rows with a null in either column are dropped.
    """
    members = df.select(
        col(key_col).alias("key"), col(id_col).cast("long").alias("id")
    ).dropna()
    sorted_members = members.repartitionByRange("key", "id").sortWithinPartitions(
        "key", "id"
    )
    runs = map_batches(
        sorted_members, _serialize_id_runs, "key binary, id long, ids string"
    )
    runs = runs.repartition("key").sortWithinPartitions("key", "id", length("ids"))
    return map_batches(runs, _hash_id_runs, "key binary, sha256 string").toDF(
        key_col, "sha256"
    )


def _serialize_id_runs(batches: Batches) -> Batches:
    for batch in batches:
        offsets = ragged.run_offsets(
            batch["key"].dictionary_encode().indices.to_numpy()
        )
        ids = pc.binary_join(
            ragged.to_lists(batch["id"].cast(pa.string()), offsets), ","
        )
        yield batch.take(offsets[:-1]).append_column("ids", ids)


def _hash_id_runs(batches: Batches) -> Batches:
    def compute_digest(runs) -> str:
        hasher = sha256(next(runs)["ids"].encode())
        for run in runs:
            hasher.update(f",{run['ids']}".encode())
        return hasher.hexdigest()

    groups = groupby(
        (run for batch in batches for run in batch.to_pylist()), itemgetter("key")
    )
    digests = ({"key": key, "sha256": compute_digest(runs)} for key, runs in groups)
    for chunk in batched(digests, _GROUP_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(chunk))
