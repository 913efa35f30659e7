"""Corpus-wide questions about n-grams, asked block by block with packed arrays.

A corpus has a key for every word, and a shuffled row for each would weigh several times the text. Instead the
documents are dealt into blocks of a few megabytes. A block sends each of its distinct keys once, in one array
per shard of the key space, and the shards answer likewise. A key that half the corpus shares therefore
weighs no more than one entry per block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from sectorsift.common.arrow import arrow_schema_of
from sectorsift.llm.columns import text_or_empty
from sectorsift.llm.words import lists, mix, run_starts

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32
_COUNTS_SCHEMA = "shard int, block int, key array<int>, n_docs array<int>"


def corpus_bytes() -> Column:
    """An aggregate: the size of the column `text`, with an allowance for each row."""
    return coalesce(
        F.sum(octet_length(text_or_empty()).cast("long") + _ROW_BYTES), lit(0)
    )


def count_blocks(docs: DataFrame, n_bytes: int | None = None) -> int:
    """Into how many blocks to cut the documents: enough to bound their size, and to occupy every core."""
    n_bytes = docs.select(corpus_bytes()).first()[0] if n_bytes is None else n_bytes
    return max(
        math.ceil(n_bytes / BLOCK_BYTES),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )


class Blocks:
    """Documents dealt into blocks by their ids. However often one query visits them, they are shuffled once.

    Rows without a `doc_id` and those whose id is in `without` are left out. Of the rows that repeat an id,
    the one whose text has the least MD5 counts. A null text is empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_bytes: int | None = None,
        without: DataFrame | None = None,
    ):
        self.n_blocks = count_blocks(docs, n_bytes)
        rows = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        if without is not None:
            # A row without a text cancels its document, which spares the corpus a second shuffle for a join.
            rows = rows.union(without.select("doc_id", lit(None)))
        self._rows = rows.where(isnotnull("doc_id")).withColumn(
            "block", self.block_of("doc_id")
        )

    def block_of(self, doc_id: str) -> Column:
        """The block of a document."""
        return pmod(xxhash64(doc_id), self.n_blocks).cast("int")

    def apply(self, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call `function` with the `doc_id`, `text` and `block` of each block's documents, in id order."""
        run = _on_documents(function, schema)
        return self._rows.groupBy("block").applyInArrow(lambda rows: run(rows), schema)

    def apply_with(
        self,
        mail: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `apply`, also passing the rows of `mail` that have the same `block`."""
        run = _on_documents(function, schema)
        rows = self._rows.toDF(*self._rows.columns)
        return (
            rows.groupBy("block")
            .cogroup(mail.groupBy("block"))
            .applyInArrow(lambda a, b: run(a, b), schema)
        )


class DocumentCounts:
    """Counts in how many documents each 64-bit key occurs.

    A key travels as its shard and 32 more bits. About one in several thousand meets another there and gets
    their joint count, so a count may be too high but never too low, and is the same wherever it is asked for.
    """

    def __init__(self, n_shards: int):
        self.n_shards = n_shards

    def gather(
        self, blocks: Blocks, keys_of: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """The mail that tells each block about its shared keys. `keys_of` lists a key once per document."""

        def ask(docs: pa.Table) -> pa.Table:
            slots, n_docs = np.unique(self._slots(keys_of(docs)), return_counts=True)
            return pack(
                "shard",
                slots >> 32,
                block=docs["block"][0],
                key=slots.astype(np.int32),
                n_docs=n_docs,
            )

        def answer(asked: pa.Table) -> pa.Table:
            keys = unpack(asked, "key")
            codes = pd.factorize(keys)[0]
            totals = (
                np.bincount(codes, unpack(asked, "n_docs"))
                .clip(max=2**31 - 1)
                .astype(np.int32)[codes]
            )
            shared = totals > 1
            senders = unpack(asked, "block", along="key")[shared]
            return pack(
                "block",
                senders,
                shard=asked["shard"][0],
                key=keys[shared],
                n_docs=totals[shared],
            )

        return by_shard(blocks.apply(ask, _COUNTS_SCHEMA), answer, _COUNTS_SCHEMA)

    def look_up(self, mail: pa.Table, keys: np.ndarray) -> np.ndarray:
        """The counts of a block's keys, from its mail."""
        shards = unpack(mail, "shard", along="key").astype(np.int64)
        slots = shards << 32 | unpack(mail, "key").view(np.uint32)
        return np.append(unpack(mail, "n_docs"), 1)[
            pd.Index(slots).get_indexer(self._slots(keys))
        ]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.n_shards << 32)).view(np.int64)


def first_in_document(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are not repeats of an earlier key of the same owner."""
    return ~pd.Index(keys + mix(owners.astype(np.uint64))).duplicated()


def by_shard(
    packed: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `function` with all packed rows of each `shard`."""
    arrow_schema = arrow_schema_of(schema)
    return packed.groupBy("shard").applyInArrow(
        lambda rows: conform(function(rows), arrow_schema), schema
    )


def pack(
    name: str, receivers: np.ndarray, **columns: np.ndarray | pa.Scalar
) -> pa.Table:
    """One row per distinct receiver, in the column `name`, with its share of each array and each scalar whole."""
    order = np.argsort(receivers, kind="stable")
    firsts = run_starts(receivers[order])
    sizes = np.diff(firsts, append=len(order))
    packed = {
        column: (
            pa.repeat(values, len(firsts))
            if isinstance(values, pa.Scalar)
            else lists(sizes, values[order])
        )
        for column, values in columns.items()
    }
    return pa.table({name: receivers[order[firsts]], **packed})


def unpack(packed: pa.Table, name: str, along: str | None = None) -> np.ndarray:
    """A column of arrays laid end to end, or a scalar column repeated to run `along` one."""
    if along is None:
        return pc.list_flatten(packed[name]).to_numpy()
    return np.repeat(
        packed[name].to_numpy(), pc.list_value_length(packed[along]).to_numpy()
    )


def conform(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """The columns of `schema`, in its order and types."""
    return table.select(schema.names).cast(schema)


def _on_documents(
    function: Callable[..., pa.Table], schema: str
) -> Callable[..., pa.Table]:
    arrow_schema = arrow_schema_of(schema)

    def run(rows: pa.Table, *mail: pa.Table) -> pa.Table:
        docs = _documents(rows)
        return (
            conform(function(docs, *mail), arrow_schema)
            if len(docs)
            else arrow_schema.empty_table()
        )

    return run


def _documents(rows: pa.Table) -> pa.Table:
    ids = rows["doc_id"].to_numpy()
    digests = np.zeros(len(ids), "S32")
    for index in np.flatnonzero(pd.Index(ids).duplicated(keep=False)):
        if (text := rows["text"][index]).is_valid:
            digests[index] = hashlib.md5(
                text.as_buffer(), usedforsecurity=False
            ).hexdigest()
    order = np.lexsort((digests, ids))
    return rows.take(order[run_starts(ids[order])]).drop_null()
