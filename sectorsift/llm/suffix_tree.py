"""Language-model scores from a probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Tokens are the words of a text, with A-Z lower-cased, plus one end token, which is also the context of the first
word. Tokens and n-grams are identified by 64-bit hashes.

The root is the unigram distribution with add-one smoothing. Each context below it stores the tokens that follow it
at least `MIN_COUNT` times, regardless of corpus size. All other tokens back off to the next shorter suffix.

The tree grows with the corpus, so it is stored entirely in DataFrames. A text's log probability is a sum of one
weight per n-gram. Weights of the most frequent n-grams are broadcast, and the rest are joined as packed arrays.
Those keys and weights are still larger than the text, so a large corpus is scored in a few slices, and each step
frees its scratch data before the next begins. The weights are shuffled once, into buckets that every slice reads
without another shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, pmod, xxhash64

from sectorsift.common.arrow import spark_to_arrow_schema
from sectorsift.common.joins import get_shuffle_partitions, skew_join
from sectorsift.common.scratch import (
    scratch_scope,
    short_lived_shuffles,
    spill,
    spill_bucketed,
    spill_measured,
)
from sectorsift.llm.blocks import (
    BLOCK_BYTES,
    apply_per_shard,
    conform_to_schema,
    compute_num_blocks,
    pack_by_destination,
)
from sectorsift.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    chunks,
    to_list_array,
    mix64,
    counts_to_offsets,
)

MAX_DEPTH = 3
MIN_COUNT = 3
BROADCAST_SHARE = 1e-6
_DISCOUNT = 0.9
_END_TOKEN = 0
_ROOT_CONTEXT = 1
_BLOCKS_PER_SHARD = 4
_BLOCKS_PER_SLICE = 64
_MAX_SLICES = 8
_KEYS_PER_SHARD = 1 << 19
_BATCHES_PER_PACK = 64
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (46, 52, 58)
_ITEM_TYPES = {
    "key": "i8",
    "context": "i8",
    "token": "i8",
    "n": "i4",
    "rare": "i4",
    "log_count": "f8",
    "gain": "f8",
}
_SUM_COLUMNS = ("n_known", "log_counts", "gains")
_SUMS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, gains double"
)


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. `contexts[k]` holds the n-grams of `k + 1` tokens that have a stored next token."""

    weights: DataFrame  # key, n, gain, and log_count for unigrams: the score contribution of each occurrence
    n_tokens: int
    n_distinct: int
    contexts: list[DataFrame]  # context, shorter, n_context, backoff, is_state
    broadcast_from: int  # minimum count `n` for a weight to be broadcast


def train(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    broadcast_share: float = BROADCAST_SHARE,
    penalty: float = 1.0,
) -> SuffixTree:
    """Train a tree on the `text` of all rows, in one pass per depth. Duplicates are counted; null text is empty.

    A context is retained if its count, times its KL divergence in nats from its suffix, exceeds `penalty` per added
    parameter, or if it is the suffix of a retained context. Scoring broadcasts at most `1 / broadcast_share`
    n-grams of each length; this setting does not affect the scores.
    """
    texts = docs.select("text")
    spark = docs.sparkSession
    n_shards = math.ceil(compute_num_blocks(texts) / _BLOCKS_PER_SHARD)
    with short_lived_shuffles(spark), scratch_scope(spark) as persist:
        counts = _count_ngrams(
            texts,
            lambda tokens: (np.full(len(tokens), _ROOT_CONTEXT), tokens),
            n_shards,
            1,
        )
        counts, totals = spill_measured(counts, n=F.sum("n"), v=count("*"))
        n_tokens = totals["n"] or 0
        n_distinct = totals["v"]
        root_columns = {
            "suffix": col("context"),
            "own": (col("n") + 1) / (n_tokens + n_distinct + 1),
        }
        parent_level, levels = (
            counts.where(col("n") >= MIN_COUNT).withColumns(root_columns),
            [],
        )
        while (
            len(levels) < max_depth
            and (frequent := _KeyBloomFilter(parent_level)).n_keys
        ):
            extract_candidates = partial(_candidate_ngrams, frequent, len(levels) + 1)
            with scratch_scope(spark) as persist_level:
                parent_level = persist_level(
                    _apply_discounting(
                        spill(
                            _count_ngrams(
                                texts, extract_candidates, n_shards, MIN_COUNT
                            )
                        ),
                        parent_level,
                    )
                )
            levels.append(parent_level)
        contexts = []
        for level in reversed(levels):
            contexts.insert(
                0,
                persist(
                    _evaluate_contexts(
                        level, contexts[0] if contexts else None, penalty
                    )
                ),
            )
        weights = persist(_compute_weights(counts, levels, contexts))
    return SuffixTree(
        weights, n_tokens, n_distinct, contexts, math.ceil(broadcast_share * n_tokens)
    )


def score(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, and the log10 probability of its text: `score` under the tree
    and `base_score` under the root alone. Each token is predicted by the longest state that is a suffix of its history.

    Null text is treated as empty, so it has only the end token. Duplicate rows and null ids are scored normally.
    """
    docs, spark = docs.select(col("doc_id").cast("long"), "text"), docs.sparkSession
    weights = tree.weights.fillna(0)
    is_frequent = col("n") >= tree.broadcast_from
    rare_weights = weights.where(~is_frequent).drop("n")
    n_blocks = compute_num_blocks(docs)
    n_slices = min(math.ceil(n_blocks / _BLOCKS_PER_SLICE), _MAX_SLICES)
    with short_lived_shuffles(spark), scratch_scope(spark) as persist:
        rare_filter = _KeyBloomFilter(rare_weights)
        broadcast_lookups = spark.sparkContext.broadcast(
            (_WeightLookup(weights.where(is_frequent).drop("n").toArrow()), rare_filter)
        )
        n_shards = math.ceil(
            max(
                n_blocks / n_slices / _BLOCKS_PER_SHARD,
                rare_filter.n_keys / _KEYS_PER_SHARD,
            )
        )
        shards = spill_bucketed(
            _shard_weights(rare_weights, n_shards),
            "shard",
            min(n_shards, get_shuffle_partitions(docs)),
        )
        sums = []
        for slice_id in range(n_slices):
            with scratch_scope(spark):
                slice_docs = docs.where(
                    pmod(xxhash64("doc_id", "text"), n_slices) == slice_id
                )
                blocks = spill(
                    _sum_broadcast_weights(
                        slice_docs, broadcast_lookups, len(tree.contexts), n_shards
                    )
                )
                sums.append(persist(_add_sharded_weights(blocks, shards)))
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        tree.n_tokens + tree.n_distinct + 1
    )
    scores = base_score.alias("base_score"), (base_score + col("gains")).alias("score")
    return reduce(DataFrame.union, sums).select(
        "doc_id", "n_tokens", "n_known", *scores
    )


class _WeightLookup:
    """A subset of the weights, indexed by key. Missing keys map to index -1, which holds a zero weight."""

    def __init__(self, columns: pa.Table | dict[str, np.ndarray]):
        self.index = pd.Index(np.asarray(columns["key"]))
        self.log_counts = np.append(columns["log_count"], 0)
        self.gains = np.append(columns["gain"], 0)


def _shard_weights(weights: DataFrame, n_shards: int) -> DataFrame:
    """Hash-partition the weights by key into packed arrays, each belonging to one `shard`."""
    schema = "shard int, key binary, log_count binary, gain binary"
    arrow_schema = spark_to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_PACK)):
            table = pa.Table.from_batches(batch_group)
            columns = {name: table[name].to_numpy() for name in table.column_names}
            packed = pack_by_destination(
                "shard", _assign_shards(columns["key"], n_shards), **columns
            )
            yield from conform_to_schema(
                _serialize_arrays(packed), arrow_schema
            ).to_batches()

    return weights.mapInArrow(pack_partition, schema)


def _sum_broadcast_weights(
    docs: DataFrame, broadcast_lookups: Broadcast, depth: int, n_shards: int
) -> DataFrame:
    """For each `block`, emit one row per text with its broadcast weight sums, and one row per `shard` with the
    distinct keys still to be looked up there. A text's `rare` column indexes into the concatenation of those keys.
    """
    schema = f"block bigint, shard int, key binary, {_SUMS_SCHEMA}, rare binary"
    arrow_schema = spark_to_arrow_schema(schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_weights, rare_filter = broadcast_lookups.value
        for block_id, chunk in enumerate(
            chunks(batches, size=BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            tokens, lengths = _tokenize(chunk["text"])
            keys, is_valid = _hash_ngrams(tokens, depth + 1)
            text_indices = np.repeat(np.arange(len(chunk)), lengths)
            sums = dict.fromkeys(_SUM_COLUMNS, 0)
            positions = np.arange(len(tokens))
            is_rare = np.zeros_like(is_valid)
            for level in range(depth + 1):
                positions = positions[is_valid[level][positions]]
                indices = frequent_weights.index.get_indexer(keys[level][positions])
                is_known = indices >= 0
                indices = indices[is_known]
                misses = positions[~is_known]
                sums = _accumulate_weights(
                    sums,
                    len(chunk),
                    text_indices[positions[is_known]],
                    frequent_weights.log_counts[indices],
                    frequent_weights.gains[indices],
                )
                is_known[~is_known] = is_rare[level][misses] = rare_filter.may_have(
                    keys[level][misses]
                )
                # An n-gram has a weight only if its suffix has one.
                positions = positions[is_known]
            codes, lookup_keys = pd.factorize(keys.T[is_rare.T])
            shards = _assign_shards(lookup_keys, n_shards)
            ranks = np.empty(len(lookup_keys), np.int32)
            ranks[np.argsort(shards, kind="stable")] = np.arange(len(lookup_keys))
            rare_indices = to_list_array(
                np.bincount(text_indices, is_rare.sum(axis=0)).astype(np.int64),
                ranks[codes],
            )
            texts = pa.table(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    **sums,
                    "rare": rare_indices,
                }
            )
            rows = map(
                _serialize_arrays,
                (texts, pack_by_destination("shard", shards, key=lookup_keys)),
            )
            rows = pa.concat_tables(rows, promote_options="default")
            yield from conform_to_schema(
                rows.append_column("block", pa.repeat(block_id, len(rows))),
                arrow_schema,
            ).to_batches()

    return docs.mapInArrow(sum_partition, schema)


def _add_sharded_weights(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the sharded weights to each text's partial sums. Shards return each block's weights in request order."""

    def look_up_weights(requests: pa.Table, packed: pa.Table) -> pa.Table:
        weights = _WeightLookup(
            {
                name: _deserialize_arrays(packed, name)
                for name in ("key", "log_count", "gain")
            }
        )
        indices = weights.index.get_indexer(_deserialize_arrays(requests, "key"))
        sizes = _array_lengths(requests, "key")
        responses = requests.select(["block", "shard"]).append_column(
            "log_count", to_list_array(sizes, weights.log_counts[indices])
        )
        return _serialize_arrays(
            responses.append_column(
                "gain", to_list_array(sizes, weights.gains[indices])
            )
        )

    def merge_responses(texts: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        indices = _deserialize_arrays(texts, "rare")
        text_indices = np.repeat(np.arange(len(texts)), _array_lengths(texts, "rare"))
        sums = {name: texts[name].to_numpy() for name in _SUM_COLUMNS}
        sums = _accumulate_weights(
            sums,
            len(texts),
            text_indices,
            _deserialize_arrays(responses, "log_count")[indices],
            _deserialize_arrays(responses, "gain")[indices],
        )
        return pa.table(
            {"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"], **sums}
        )

    requests = (
        blocks.where("shard IS NOT NULL")
        .select("block", "shard", "key")
        .groupBy("shard")
    )
    schema = "block bigint, shard int, log_count binary, gain binary"
    responses = requests.cogroup(shards.groupBy("shard")).applyInArrow(
        look_up_weights, schema
    )
    texts = blocks.where("shard IS NULL").drop("shard", "key")
    return (
        texts.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(merge_responses, _SUMS_SCHEMA)
    )


def _accumulate_weights(
    sums: dict,
    n_texts: int,
    text_indices: np.ndarray,
    log_counts: np.ndarray,
    gains: np.ndarray,
) -> dict:
    """Return the per-text sums with the given weights added. Only known unigrams have a log count."""
    return {
        "n_known": sums["n_known"]
        + np.bincount(text_indices[log_counts > 0], minlength=n_texts),
        "log_counts": sums["log_counts"]
        + np.bincount(text_indices, log_counts, n_texts),
        "gains": sums["gains"] + np.bincount(text_indices, gains, n_texts),
    }


def _serialize_arrays(packed: pa.Table) -> pa.Table:
    """Serialize each array to one binary value, which Spark copies in bulk instead of element by element."""
    for index, name in enumerate(packed.column_names):
        if pa.types.is_list(packed[name].type):
            items = (
                pc.list_flatten(packed[name])
                .to_numpy()
                .astype(_ITEM_TYPES[name], copy=False)
            )
            offsets = (
                counts_to_offsets(pc.list_value_length(packed[name]).to_numpy())
                * items.itemsize
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
            values = pa.Array.from_buffers(pa.large_binary(), len(packed), buffers)
            packed = packed.set_column(index, name, values.cast(pa.binary()))
    return packed


def _deserialize_arrays(packed: pa.Table, name: str) -> np.ndarray:
    """Deserialize a binary column into one concatenated array."""
    return np.frombuffer(b"".join(packed[name].to_pylist()), _ITEM_TYPES[name])


def _array_lengths(packed: pa.Table, name: str) -> np.ndarray:
    return (
        pc.binary_length(packed[name]).to_numpy()
        // np.dtype(_ITEM_TYPES[name]).itemsize
    )


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )


class _KeyBloomFilter:
    """A size-bounded Bloom filter over a DataFrame's `key` column, used as a prefilter. It has no false negatives."""

    def __init__(self, df: DataFrame):
        self.n_keys = df.count()
        self._words = np.zeros(
            min(self.n_keys // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS), np.int64
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        word_index = expr(
            f"int(shiftright((key & {2**32 - 1}) * {len(self._words)}, 32)) AS place"
        )
        word_masks = (
            df.groupBy(word_index).agg(expr(f"bit_or({bits}) AS bits")).toArrow()
        )
        self._words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        bits = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS)
        )
        return self._words[(keys & 2**32 - 1) * len(self._words) >> 32] & bits == bits


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = TokenizedTexts(texts, LOWER_CASE)
    return (
        np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.counts + 1,
    )


def _ngram_key(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair. For the root context, the key is the token's own hash."""
    return mix64((contexts - _ROOT_CONTEXT).view(np.uint64)).view(np.int64) + tokens


def _hash_ngrams(tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key for each length and end position, and a mask of the n-grams that lie within one text."""
    keys = [tokens]
    is_valid = [np.ones(len(tokens), bool)]
    for depth in range(1, max_length):
        keys.append(_ngram_key(np.roll(keys[-1], 1), tokens))
        is_valid.append(
            is_valid[0]
            if depth == 1
            else np.roll(is_valid[-1] & (tokens != _END_TOKEN), 1)
        )
    return np.stack(keys), np.stack(is_valid)


def _candidate_ngrams(
    frequent: _KeyBloomFilter, depth: int, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `depth`-token contexts and their next tokens, for n-grams whose prefix and suffix may both be frequent."""
    keys, is_valid = _hash_ngrams(tokens, depth + 1)
    is_frequent = frequent.may_have(keys[-2])
    positions = np.flatnonzero(is_valid[-1] & is_frequent & np.roll(is_frequent, 1))
    return keys[-2][positions - 1], tokens[positions]


def _apply_discounting(counts: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Add each token's discounted probability (`own`) and its probability under the `shorter` context (`inherited`)."""
    contexts = parent_level.selectExpr(
        "key AS context", "n AS n_context", "suffix AS shorter"
    )
    suffixes = parent_level.selectExpr(
        "context AS shorter", "token", "key AS suffix", "own AS inherited"
    )
    level = skew_join(
        skew_join(counts, contexts, ["context"]), suffixes, ["token", "shorter"]
    )
    return level.withColumn("own", (col("n") - _DISCOUNT) / col("n_context"))


def _evaluate_contexts(
    level: DataFrame, child_contexts: DataFrame | None, penalty: float
) -> DataFrame:
    """Compute each context's `backoff` factor for tokens it does not store, and whether it survives pruning."""
    contexts = level.groupBy("context", "shorter", "n_context").agg(
        expr("count(*) AS n_listed"),
        expr("1 - sum(own) AS left_over"),
        expr("(1 - sum(own)) / (1 - sum(inherited)) AS backoff"),
        expr("sum(own * ln(own / inherited)) AS listed_divergence"),
    )
    is_state = expr(
        "n_context * (listed_divergence + left_over * ln(backoff))"
    ) > penalty * (col("n_listed") + 1)
    if child_contexts is not None:
        required_suffixes = (
            child_contexts.where("is_state")
            .selectExpr("shorter AS context", "true AS is_needed")
            .distinct()
        )
        contexts = contexts.join(required_suffixes, "context", "left")
        is_state = is_state | isnotnull("is_needed")
    return contexts.select(
        "context", "shorter", "n_context", "backoff", is_state.alias("is_state")
    )


def _compute_weights(
    unigram_counts: DataFrame, levels: list[DataFrame], contexts: list[DataFrame]
) -> DataFrame:
    """Compute additive n-gram weights. A state adds its log backoff for any next token. A stored token's weight
    cancels that term and replaces the probability under the shorter state, which also stores it, with its own.
    """
    weights = unigram_counts.selectExpr(
        "key", "n", "0D AS gain", "log10(n + 1) AS log_count"
    )
    if levels:
        states = reduce(DataFrame.union, contexts).where("is_state")
        state_ngrams = skew_join(
            reduce(DataFrame.union, levels),
            states.select("context", "backoff"),
            ["context"],
        )
        weights = weights.union(
            states.selectExpr("context", "n_context", "log10(backoff)", "NULL")
        )
        state_ngrams = spill(
            state_ngrams.selectExpr(
                "key", "n", "log10(own / inherited / backoff) AS gain"
            )
        )
        weights = weights.unionByName(state_ngrams, allowMissingColumns=True)
    return weights.groupBy("key", "n").agg(
        F.sum("gain").alias("gain"), F.max("log_count").alias("log_count")
    )


def _count_ngrams(
    texts: DataFrame,
    extract_pairs: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
    min_count: int,
) -> DataFrame:
    """Return each (`context`, `token`) pair seen at least `min_count` times, with its `key` and exact count `n`.

    Counts are pre-aggregated map-side before the shuffle.
    """
    schema = "shard int, context binary, token binary, n binary"
    arrow_schema = spark_to_arrow_schema(schema)

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=BLOCK_BYTES):
            counts = _aggregate_counts(*extract_pairs(_tokenize(chunk["text"])[0]))
            # Sort by token to improve compression.
            order = np.argsort(counts["token"])
            counts = {name: values[order] for name, values in counts.items()}
            shards = _assign_shards(counts.pop("key"), n_shards)
            yield from conform_to_schema(
                _serialize_arrays(pack_by_destination("shard", shards, **counts)),
                arrow_schema,
            ).to_batches()

    def merge_counts(packed: pa.Table) -> pa.Table:
        counts = _aggregate_counts(
            *(_deserialize_arrays(packed, name) for name in ("context", "token", "n"))
        )
        return pa.table(counts).filter(counts["n"] >= min_count)

    return apply_per_shard(
        texts.mapInArrow(count_chunks, schema),
        merge_counts,
        "key long, context long, token long, n long",
    )


def _aggregate_counts(
    contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    codes, keys = pd.factorize(_ngram_key(contexts, tokens))
    positions = np.empty(len(keys), np.int64)
    positions[codes] = np.arange(len(codes))
    totals = np.bincount(codes, counts).astype(np.int64)
    return {
        "key": keys,
        "context": contexts[positions],
        "token": tokens[positions],
        "n": totals,
    }
