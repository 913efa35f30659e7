"""Reconstruct training conversations from messages that quote each other, such as emails and forum posts.

Input rows have `conv_id`, `turn`, `role` and `text`. A conversation may be as large as a whole mailing list,
because messages are only ever collected into parts of bounded length.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    format_string,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    lower,
    md5,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from sectorsift.common.joins import Lookup, skew_join
from sectorsift.common.ordered import with_preceding_max
from sectorsift.common.scratch import short_lived_shuffles, spill, spill_measured
from sectorsift.llm.blocks import corpus_bytes
from sectorsift.llm.columns import WHITE_SPACE, let, text_or_empty

MESSAGES_PER_PART = 64
SHINGLE_WORDS = 4
_TURNS_PER_BLOCK = 1024
_SHORT_CONVERSATION_BYTES = 1 << 20
_TEXT_BYTES_PER_TASK = 4 << 20
_WHOLE, _LINES, _SENTENCES, _SHINGLES = range(4)
_SENTENCE_END = r"[.!?…][\"'”’»)\]]*(?:\s|$)|[。！？]"
# In scripts written without spaces, treat each character as a word.
_WORD = r"[\p{L}\p{N}&&[^\u0e00-\u0eff\u3040-\u9fff]]+|[\p{L}\p{N}]"
_QUOTE_MARKS = r"^(?:[ \t>]*>)?"
# Matches the attribution line before a quotation ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION = r"(?i)(?:wrote|writes|schrieb[^:]{0,200}|a écrit|escribió) ?:\s*$"


def format_conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with its `messages` in reply order and rendered as `chat` text.

    See `thread_messages`. A null role is rendered as "unknown". A message that contains only quotations is
    included in `messages` but omitted from `chat`.
    """
    message = struct("position", "turn", "role", "text", "reply_to", "depth")
    part = floor(col("position") / messages_per_part).alias("part")
    parts = (
        thread_messages(messages)
        .groupBy("conv_id", part)
        .agg(sort_array(collect_list(message)).alias("all"))
    )

    def render_message(msg: Column) -> Column:
        return format_string(
            "<|%s|>\n%s<|end|>\n", coalesce(msg["role"], lit("unknown")), msg["text"]
        )

    chat = concat_ws(
        "", transform(F.filter("all", lambda msg: msg["text"] != ""), render_message)
    )
    n_messages = size("all").cast("long").alias("n_messages")
    return parts.select(
        "conv_id", "part", n_messages, col("all").alias("messages"), chat.alias("chat")
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotations from each message and add `reply_to` (the parent's turn), `depth` and `position`.

    A message's parent is the earlier message that originated the most of its quoted text. The shallowest quote
    level with a match is used, so a reply to a missing message is attached to the message that one quoted.
    Matching ignores case, punctuation and line wrapping. A trimmed quotation is matched by its sentences or its
    shingles of `SHINGLE_WORDS` words, provided the matches cover at least half of the quoted paragraph.
    Positions are zero-based within each conversation and follow a depth-first preorder of the reply trees,
    with siblings ordered by turn.

    Rows are deduplicated. Ties on `turn` are broken by a hash and null turns sort last. Null text is treated as
    empty, and messages with a null `conv_id` form one conversation. Other columns are ignored.
    """
    fields = ("conv_id", "turn", "role", "text")
    keyed = messages.select(*fields).withColumns(
        {"conversation": _hash_columns("conv_id"), "id": _hash_columns(*fields)}
    )
    turn_nulls_last = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    keyed = keyed.withColumn("at", struct(turn_nulls_last.alias("order"), "id", "turn"))
    with short_lived_shuffles(messages.sparkSession):
        replies = spill(
            keyed.select("conversation", "id", "at")
            .distinct()
            .join(_find_parents(keyed), "id", "left")
        )
    unquoted_lines = F.filter(
        _parse_lines(), lambda line: (line["level"] == 0) & ~line["introduces"]
    )
    unquoted_text = btrim(
        concat_ws("\n", transform(unquoted_lines, lambda line: line["body"])),
        lit(WHITE_SPACE),
    )
    unquoted = keyed.select(
        "id", "conv_id", "turn", "role", unquoted_text.alias("text")
    ).distinct()
    thread_positions = replies.selectExpr("id", "parent.turn AS reply_to").join(
        _compute_reply_order(replies), "id"
    )
    return unquoted.join(thread_positions, "id").drop("id")


def _parse_lines() -> Column:
    """Parse `text` into lines with a quote `level`, a `body`, and an `introduces` flag for attribution lines."""

    def parse_line(line: Column) -> Column:
        def split_quote_prefix(prefix: Column) -> Column:
            level = F.length(prefix) - F.length(replace(prefix, lit(">")))
            return struct(
                level.alias("level"), substr(line, F.length(prefix) + 1).alias("body")
            )

        return let(regexp_extract(line, _QUOTE_MARKS, 0), split_quote_prefix)

    def flag_attributions(lines: Column) -> Column:
        def flag_line(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            line_after_next = get(lines, index + 2)
            is_deeper_after_blank = (trim(next_line["body"]) == "") & (
                line_after_next["level"] > line["level"]
            )
            precedes_quote = coalesce(
                (next_line["level"] > line["level"]) | is_deeper_after_blank, lit(False)
            )
            return line.withField(
                "introduces", precedes_quote & line["body"].rlike(_ATTRIBUTION)
            )

        return transform(lines, flag_line)

    return let(
        transform(split(text_or_empty(), r"\r?\n"), parse_line), flag_attributions
    )


def _parse_paragraphs() -> Column:
    """Group consecutive lines of the same quote `level` into paragraphs of unwrapped `text` and normalized `lines`."""

    def normalize_line(line: Column) -> Column:
        return line.withField(
            "passage",
            when(line["introduces"], "").otherwise(_normalize_text(line["body"])),
        )

    def group_lines(lines: Column) -> Column:
        def get_level(index: Column) -> Column:
            return when(
                get(lines, index)["passage"] != "", get(lines, index)["level"]
            ).otherwise(-1)

        def build_paragraph(first: Column, last: Column) -> Column:
            paragraph_lines = F.slice(lines, first + 1, last - first + 1)
            text = concat_ws(" ", paragraph_lines["body"]).alias("text")
            return struct(
                lines[first]["level"].alias("level"),
                text,
                paragraph_lines["passage"].alias("lines"),
            )

        indices = F.filter(
            sequence(lit(0), size(lines) - 1), lambda index: get_level(index) >= 0
        )
        first_indices = F.filter(
            indices, lambda index: get_level(index) != get_level(index - 1)
        )
        last_indices = F.filter(
            indices, lambda index: get_level(index) != get_level(index + 1)
        )
        return zip_with(first_indices, last_indices, build_paragraph)

    return let(transform(_parse_lines(), normalize_line), group_lines)


def _normalize_text(text: Column) -> Column:
    return lower(regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}]+", ""))


def _split_passages(paragraph: Column) -> Column:
    """Split a paragraph at four granularities (`cut`) into passages with a hash `key` and a `weight` in characters."""

    def build_passage(
        granularity: int, passage: Column, covered_text: Column | None = None
    ) -> Column:
        weight = F.length(passage if covered_text is None else covered_text).alias(
            "weight"
        )
        return struct(
            lit(granularity).alias("cut"),
            xxhash64(lit(granularity <= _LINES), passage).alias("key"),
            weight,
        )

    def build_shingles(words: Column) -> Column:
        last_start = greatest(size(words) - SHINGLE_WORDS + 1, lit(1))

        def shingle(start: Column) -> Column:
            return concat_ws("", F.slice(words, start, SHINGLE_WORDS))

        # Original text has a shingle starting at every word, so quoted shingles can match without overlapping.
        sliding = transform(
            sequence(lit(1), last_start),
            lambda start: build_passage(_SHINGLES, shingle(start)),
        )
        starts = sequence(lit(1), greatest(size(words), lit(1)), lit(SHINGLE_WORDS))
        tumbling = transform(
            starts,
            lambda start: build_passage(
                _SHINGLES, shingle(least(start, last_start)), shingle(start)
            ),
        )
        return when(paragraph["level"] == 0, sliding).otherwise(tumbling)

    return concat(
        array(build_passage(_WHOLE, concat_ws("", paragraph["lines"]))),
        transform(paragraph["lines"], lambda line: build_passage(_LINES, line)),
        transform(
            split(paragraph["text"], _SENTENCE_END),
            lambda text: build_passage(_SENTENCES, _normalize_text(text)),
        ),
        let(
            regexp_extract_all(lower(paragraph["text"]), lit(_WORD), 0), build_shingles
        ),
    )


def _explode_passages(messages: DataFrame) -> DataFrame:
    """Return one row per passage of each message, with the `number`, `level` and `length` of its paragraph."""
    paragraphs = messages.select(
        "conversation",
        "at",
        posexplode_outer(_parse_paragraphs()).alias("number", "paragraph"),
    )
    length = F.length(concat_ws("", "paragraph.lines")).alias("length")
    paragraphs = paragraphs.filter(isnotnull("number")).select(
        "*", "paragraph.level", length
    )
    passages = paragraphs.select(
        "*", inline_outer(_split_passages(col("paragraph")))
    ).drop("paragraph")
    return passages.filter("weight > 0")


def _match_quoted_passages(messages: DataFrame) -> DataFrame:
    """Return each quoted passage with its `parent`: the conversation's first message to contain it unquoted, if any.

    Exploded passages are many times larger than their text, so short conversations are shuffled as text, then
    split and matched within one task. Passages are shuffled only for long conversations, to spread them over tasks.
    """
    sizes = messages.groupBy("conversation").agg(corpus_bytes().alias("n_bytes"))
    sizes, metrics = spill_measured(sizes, n_bytes=F.sum("n_bytes"))
    long_convs = Lookup(
        sizes.filter(col("n_bytes") > _SHORT_CONVERSATION_BYTES).select("conversation")
    )
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil((metrics["n_bytes"] or 0) / _TEXT_BYTES_PER_TASK), n_cores
    )
    short_conv_messages = long_convs.join_to(
        messages, ["conversation"], "left_anti"
    ).repartition(n_partitions, "conversation")
    first_source = F.min(when(col("level") == 0, col("at")))
    matches = _explode_passages(short_conv_messages).withColumn(
        "parent", first_source.over(Window.partitionBy("key", "conversation"))
    )
    matches = matches.filter("level > 0")
    if long_convs.is_empty:
        return matches
    passages = spill(
        _explode_passages(
            long_convs.join_to(messages, ["conversation"], "left_semi").repartition(
                n_partitions, "id"
            )
        )
    )
    # Keep one original per passage to avoid join fan-out on common phrases.
    # Grouping by conversation first keeps a message's rows close together, so they compress well.
    originals = passages.groupBy("conversation", "key").agg(
        first_source.alias("parent"), expr("bool_or(level > 0) AS is_quoted")
    )
    originals = originals.filter("is_quoted").drop("is_quoted")
    return matches.unionByName(
        skew_join(passages.filter("level > 0"), originals, ["key", "conversation"])
    )


def _find_parents(messages: DataFrame) -> DataFrame:
    """Return the `id` and `parent` of each message that quotes an earlier one."""
    matches = _match_quoted_passages(messages).filter("parent < at")
    scores = matches.groupBy(
        col("at.id").alias("id"), "level", "number", "length", "cut", "parent"
    )
    scores = scores.agg(F.sum("weight").alias("weight"))
    # Require a minimum coverage so that a common phrase in an external quotation is not a false match.
    scores = scores.withColumn(
        "traced", F.sum("weight").over(Window.partitionBy("id", "number", "cut"))
    )
    scores = scores.filter(f"cut <= {_LINES} OR 2 * traced >= length")
    # All granularities cover the same characters, so keep only the best per paragraph to avoid double counting.
    scores = scores.groupBy("id", "level", "parent", "number").agg(
        F.max("weight").alias("weight")
    )
    scores = scores.groupBy("id", "level", "parent").agg(
        F.sum("weight").alias("weight")
    )
    return scores.groupBy("id").agg(
        F.max(struct(-col("level"), "weight", "parent"))["parent"].alias("parent")
    )


def _compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute the `depth` and `position` of each `id`, for reply trees of any height and width.

    Builds an Euler tour that enters and leaves each message once, with each step linked to its predecessor.
    Pointer jumping then computes prefix sums over the tour in a logarithmic number of joins on unique keys.
    """
    siblings = replies.withColumns(
        {
            "family": coalesce("parent.id", "conversation"),
            "block": expr(f"at.order div {_TURNS_PER_BLOCK}"),
        }
    )
    tree = with_preceding_max(siblings, "family", "block", "at", col("at"), "elder")
    last_children = replies.groupBy(col("parent.id").alias("id")).agg(
        F.max("at").alias("youngest")
    )
    tour_lengths = replies.groupBy("conversation").agg(
        (2 * count("*") - 1).alias("n_steps")
    )
    tree = skew_join(
        tree.join(last_children, "id", "left"), tour_lengths, ["conversation"]
    )
    steps = tree.selectExpr(
        "n_steps",
        """stack(2,
            id, coalesce(concat(elder.id, X'00'), parent.id), 1L, 0L,
            concat(id, X'00'), coalesce(concat(youngest.id, X'00'), id), 0L, 1L
        ) AS (step, back, n_entered, n_left)""",
    )
    steps, metrics = spill_measured(steps, n_steps=F.max("n_steps"))
    finished, jump_distance = [], 1
    while jump_distance < (metrics["n_steps"] or 0):
        finished.append(steps.filter(col("n_steps") <= jump_distance))
        steps = steps.filter(col("n_steps") > jump_distance)
        predecessors = steps.selectExpr(
            "step AS back", "back AS further", "n_entered AS entered", "n_left AS gone"
        )
        # Exclude completed steps: their null join keys would all shuffle to one task and cause skew.
        jumped = steps.filter("back IS NOT NULL").join(predecessors, "back")
        jumped = jumped.selectExpr(
            "n_steps", "step", "further", "n_entered + entered", "n_left + gone"
        )
        steps = spill(steps.filter("back IS NULL").union(jumped))
        jump_distance = 2 * jump_distance
    entry_steps = reduce(DataFrame.union, finished, steps).filter(
        "octet_length(step) = 16"
    )
    return entry_steps.selectExpr(
        "step AS id", "n_entered - n_left - 1 AS depth", "n_entered - 1 AS position"
    )


def _hash_columns(*names: str) -> Column:
    return unhex(md5(to_json(struct(*names), {"ignoreNullFields": "false"})))
