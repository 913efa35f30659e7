"""Streaming byte-pair encoding (BPE) and incremental decoding.

For a given merge list, later bytes can only change earlier tokens within a bounded lookahead (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). The bound is computed from the list. Tokens before it are final
and are emitted immediately, so a word of any length is encoded in constant working memory and linear time.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from sectorsift.llm.columns import text_or_empty
from sectorsift.llm.words import chunks, to_list_array

STEP_CHARS = 4096
STEP_TOKENS = 1 << 16
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64
# Maximum lookahead, in characters, that a pre-tokenizer needs to find the end of a piece.
_PIECE_LOOKAHEAD = 3
_NO_MERGE_RANK = 2**31 - 1
# Default pre-tokenizer pattern for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NOT_LATIN = re.compile(r"[^\x00-\u02ff]")
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")


def encode(docs: DataFrame, vocabulary: Vocabulary, inline: bool = False) -> DataFrame:
    """Tokenize each row's full text into `doc_id` and `token_ids`, matching the `tokenizers` library.

    Special tokens are recognised in the text but never added. A null text produces no tokens.
    Rows are encoded without a shuffle, so duplicate rows and null ids are preserved.

    With `inline`, Spark may inline the UDF into downstream expressions. A subsequent `decode` then shares its
    Python worker, which saves one process per task, but a filter on the ids would encode the texts twice.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in _iter_column_chunks(batches):
            packed = [b"".join(encoder.encode(text)) for text in texts.to_pylist()]
            yield to_list_array(
                np.array([len(row) // 4 for row in packed]),
                np.frombuffer(b"".join(packed), np.int32),
            )

    # Marking the UDF nondeterministic stops Spark from moving it or evaluating it twice.
    encode_udf = encode_batches if inline else encode_batches.asNondeterministic()
    return docs.select(
        docs["doc_id"].cast("long"), encode_udf(text_or_empty()).alias("token_ids")
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and decoded `text`, including special tokens.

    If the vocabulary has no decoder, token strings are joined with spaces, as in `tokenizers`, unless `readable`
    is set to reconstruct the words. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes, separator = vocabulary.spellings(readable)

    @arrow_udf("token_ids array<int>, text string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(token_bytes, separator)
        for ids in _iter_column_chunks(batches):
            texts = [
                "".join(decoder.decode(row.values)) if row.is_valid else ""
                for row in ids
            ]
            yield pa.StructArray.from_arrays(
                [ids, pa.array(texts, pa.string())], ["token_ids", "text"]
            )

    # The UDF also returns the ids, because Spark only chains two UDFs if nothing else reads the first one's output.
    decoded = decode_batches.asNondeterministic()(
        col("token_ids").cast("array<int>")
    ).alias("decoded")
    return encoded.select(encoded["doc_id"].cast("long"), decoded).select(
        "doc_id", "decoded.*"
    )


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library.

    The library is only used to normalise and pre-tokenize unusual text, where the ids depend on its Unicode
    tables. The file is read once on the driver, and the vocabulary is serialized with the tasks.
    """

    def __init__(self, path: str | Path):
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        self._piece = regex.compile(_get_pretokenizer_pattern(spec))
        _check_streamable(spec, keeps_spaces=bool(self._piece.search(" ")))
        tokenizer = tokenizers.Tokenizer.from_str(raw_json)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self._lower_cases = {"type": "Lowercase"} in _get_pipeline_steps(
            spec["normalizer"], "normalizers"
        )
        model = spec["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeList(model["vocab"], merges, self.word_end)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._names = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special_ids).items()
        }
        self._has_decoder = spec["decoder"] is not None

    def ordinary_pieces(self, text: str) -> list[str] | None:
        """Split text into normalised pieces, or return None if one is too long or the Unicode version could matter."""
        if not text.isascii() and (non_latin_chars := set(_NOT_LATIN.findall(text))):
            if "Cn" in map(
                unicodedata.category, non_latin_chars
            ) or not unicodedata.is_normalized("NFC", text):
                return None
        # The normalizer lowercases each character independently, so sigma never takes its word-final form.
        pieces = self._piece.findall(
            text.replace("Σ", "σ").lower() if self._lower_cases else text
        )
        return (
            pieces
            if max(map(len, pieces), default=0) <= _MAX_CACHED_PIECE_LENGTH
            else None
        )

    def spellings(self, readable: bool) -> tuple[list[bytes | None], bytes]:
        """Return the decoded bytes for each token id, and the trailing separator they use, if any."""
        tokens = [self._names.get(token_id) for token_id in range(max(self._names) + 1)]
        if not (readable or self._has_decoder):
            return [token and f"{token} ".encode() for token in tokens], b" "
        symbol_to_byte = {
            ord(symbol): value for value, symbol in enumerate(byte_symbols())
        }

        def token_to_bytes(token: str) -> bytes:
            if token in self.special_ids:
                return token.encode() + separator
            stem = token.removesuffix(self.word_end) if separator else token
            return stem.translate(symbol_to_byte).encode("latin-1") + (
                separator if stem != token else b""
            )

        separator = b" " if readable and self.word_end else b""
        return [token and token_to_bytes(token) for token in tokens], separator


class MergeList:
    """Ranked byte-level BPE merges. If `word_end` is set, the last byte of a piece uses a separate symbol."""

    def __init__(
        self, ids: dict[str, int], merges: Sequence[Sequence[str]], word_end: str = ""
    ):
        self._inner = [ids[symbol] for symbol in byte_symbols()]
        self._final = [ids[symbol + word_end] for symbol in byte_symbols()]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._widths = {token_id: len(token) for token, token_id in ids.items()}
        self.lookahead = compute_lookahead(merges) + bool(word_end)
        self._window = 2 * self.lookahead + max(self._widths.values())

    def merge(self, data: bytes, is_whole: bool = True) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until none applies."""
        tokens = [self._inner[value] for value in data]
        if is_whole:
            tokens[-1] = self._final[data[-1]]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(tokens)]
        is_long = len(ranks) > _MAX_CACHED_PIECE_LENGTH
        if is_long:
            ranks = array("i", ranks)
        while ranks:
            index = (
                int(np.frombuffer(ranks, np.int32).argmin())
                if is_long
                else ranks.index(min(ranks))
            )
            if ranks[index] == _NO_MERGE_RANK:
                break
            tokens[index] = token = self._merged[ranks[index]]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE_RANK)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE_RANK)
        return tokens

    def transduce(self, parts: Iterable[tuple[bytes, bool]]) -> Iterator[int]:
        """Yield token ids from a stream of `(data, ends_piece)` tuples.

        No merge crosses the end of a finalized token, so the remaining bytes are re-encoded independently.
        """
        window_size, pending = self._window, b""
        for data, ends_piece in parts:
            pending += data
            while len(pending) > window_size:
                n_consumed = 0
                for token in self.merge(pending[:window_size], is_whole=False):
                    if n_consumed + self._widths[token] > window_size - self.lookahead:
                        break
                    n_consumed += self._widths[token]
                    yield token
                pending = pending[n_consumed:]
            if ends_piece:
                yield from self.merge(pending)
                pending = b""


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Changes propagate left one merge at a time: if a merge's right operand can still change, so can whether its
    left operand is merged. Each further step needs a later merge whose right operand starts with that left
    operand. The lookahead is the maximum width of such a chain.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    chain_widths: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"merge {rank} uses a token that a later merge makes, so no lookahead is known to do"
            )
        right_chain_width = max(
            chain_widths.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        chain_widths[left] = max(
            chain_widths.get(left, 0), len(left) + right_chain_width
        )
    return max(chain_widths.values(), default=0)


class Encoder:
    """Encodes text in chunks, with an LRU cache of token ids for short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = vocabulary.merges
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._recall = lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: _pack_ids(vocabulary.merges.merge(piece.encode()))
        )

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the token ids of a text as chunks of packed 32-bit integers."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._encode_plain(text, start, special_match.start())
            yield _pack_ids([self._vocabulary.special_ids[special_match.group()]])
            start = special_match.end()
        yield from self._encode_plain(text, start, len(text))

    def _encode_plain(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """Encode a span with no special tokens. No state crosses a word boundary, so short pieces can be cached."""
        while start < end:
            word_end = _WORD_END.search(text, start + STEP_CHARS, end)
            chunk_end = word_end.start() if word_end else end
            pieces = (
                self._vocabulary.ordinary_pieces(text[start:chunk_end])
                if chunk_end - start <= 2 * STEP_CHARS
                else None
            )
            if pieces is not None:
                yield b"".join(map(self._recall, pieces))
            else:
                tokens = self._merges.transduce(self._parts(text, start, chunk_end))
                while packed := _pack_ids(islice(tokens, STEP_TOKENS)):
                    yield packed
            start = chunk_end

    def _parts(self, text: str, start: int, end: int) -> Iterator[tuple[bytes, bool]]:
        """Normalise and pre-tokenize in chunks, buffering trailing characters whose split depends on later input."""
        normalizer = self._vocabulary.normalizer
        pending = ""
        while start < end:
            chunk_end = min(start + STEP_CHARS, end)
            while (
                normalizer
                and chunk_end < end
                and not _is_normalization_boundary(text, chunk_end)
            ):
                chunk_end += 1
            chunk = pending + (
                normalizer.normalize_str(text[start:chunk_end])
                if normalizer
                else text[start:chunk_end]
            )
            safe_end = pending_start = (
                len(chunk)
                if chunk_end == end
                else max(len(chunk) - _PIECE_LOOKAHEAD, 0)
            )
            for _, (
                piece_start,
                piece_end,
            ) in self._vocabulary.pre_tokenizer.pre_tokenize_str(chunk):
                if piece_end > safe_end:
                    pending_start = max(piece_start, safe_end - _PIECE_LOOKAHEAD)
                    yield chunk[piece_start:pending_start].encode(), False
                    break
                yield chunk[piece_start:piece_end].encode(), True
            pending, start = chunk[pending_start:], chunk_end


class Decoder:
    """Decodes token ids incrementally, buffering any incomplete UTF-8 character and trailing separator."""

    def __init__(self, token_bytes: Sequence[bytes | None], separator: bytes):
        self._spellings = np.array(
            [*(token or b"" for token in token_bytes), b""], object
        )
        self._separator, self._held = separator, b""
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the newly completed text."""
        token_bytes = self._spellings[
            np.minimum(ids.astype(np.uint32), len(self._spellings) - 1)
        ]
        data = self._held + b"".join(token_bytes.tolist())
        ready_bytes = data.removesuffix(self._separator)
        self._held = data[len(ready_bytes) :]
        return self._characters.decode(ready_bytes)

    def finish(self) -> str:
        """Finalize the current text and reset the decoder."""
        self._held = b""
        return self._characters.decode(b"", final=True)

    def decode(self, ids: pa.Array) -> Iterator[str]:
        """Decode a complete token sequence, yielding the text in chunks."""
        non_null_ids = (ids.drop_null() if ids.null_count else ids).to_numpy()
        for start in range(0, len(non_null_ids), STEP_TOKENS):
            yield self.feed(non_null_ids[start : start + STEP_TOKENS])
        yield self.finish()


def byte_symbols() -> list[str]:
    """Return the symbol for each byte: its own character if visible, else the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(value if chr(value).isprintable() and value != 32 else next(fallback_codes))
        for value in range(256)
    ]


def _iter_column_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for chunk in chunks(
        (pa.record_batch({"values": batch}) for batch in batches), "values"
    ):
        yield chunk["values"]


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_normalization_boundary(text: str, index: int) -> bool:
    before = text[max(index - 3, 0) : index]
    after = text[index]
    if unicodedata.combining(unicodedata.normalize("NFD", after)[0]):
        return False
    normalized_separately = unicodedata.normalize(
        "NFC", before
    ) + unicodedata.normalize("NFC", after)
    return normalized_separately == unicodedata.normalize("NFC", before + after)


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_pretokenizer_pattern(spec: dict) -> str:
    match _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PIECE
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("not a plain byte-level BPE vocabulary: unsupported pre-tokenizer")


def _check_streamable(spec: dict, keeps_spaces: bool) -> None:
    """Raise ValueError for tokenizer options that prevent encoding pieces independently."""
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    allowed_steps = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([] if keeps_spaces else [collapse_whitespace]),
    ]
    checks = {
        "model": spec["model"]["type"] == "BPE"
        and not any(map(spec["model"].get, model_options)),
        "normalizer": all(
            step in allowed_steps
            for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
        ),
        "added tokens": not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"not a plain byte-level BPE vocabulary: unsupported {', '.join(unsupported)}"
        )
