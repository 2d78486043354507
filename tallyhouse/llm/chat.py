"""Convert multi-party conversations into chat training examples, one from each participant's perspective.

The participant's messages take the assistant role and contribute to the loss. Other speakers become named users::

    <|im_start|>user name=Ada
    Where is my parcel?<|im_end|>
    <|im_start|>assistant
    It left today.<|im_end|>
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.operators.skew import broadcast_if_small, repartition_for_compute
from tallyhouse.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, NAMELESS = "system", "unknown"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPECIAL_TOKEN_PATTERN = re.compile(f"({re.escape(START)}|{re.escape(END)})")
# BPE merging is quadratic in word length, so runs longer than this are encoded in chunks.
_MAX_RUN_LENGTH = 4_096
_LONG_RUN_PATTERN = re.compile(rf"(\s{{{_MAX_RUN_LENGTH}}}|\S{{{_MAX_RUN_LENGTH}}})")


def render_participant_examples(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 1_024
) -> DataFrame:
    """Render the ``text`` for each conversation and ``participant``, with the ``loss_spans`` of their messages.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. A span covers a
    message and its end token, as zero-based, end-exclusive code point offsets. The ``system`` speaker keeps its role
    and is not a participant, so system-only conversations produce no examples. Conversations longer than
    ``max_turns`` messages are split into numbered ``part``s, each rendered for its own speakers. Leading system
    messages are repeated at the start of each later part and excluded from the loss. These copies count towards
    ``n_turns`` but not ``max_turns``.

    Messages are ordered by turn with nulls last, then by speaker and text. Duplicate rows count once. A null or
    blank speaker becomes ``unknown``, null text is treated as empty, and rows with a null ``conv_id`` are dropped.
    Special tokens in names and text are escaped with a backslash to prevent message spoofing.
    """
    speaker_name = F.nullif(
        F.trim(F.regexp_replace(speaker_col, r"\s+", " ")), F.lit("")
    )
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(speaker_name, F.lit(NAMELESS)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    messages = turns.select("conv_id", message.alias("message")).filter(
        F.isnotnull("conv_id")
    )
    parts = repartition_for_compute(
        _split_conversations(messages, max_turns), "conv_id", "part"
    ).groupBy("conv_id", "part")
    conversations = parts.agg(F.sort_array(F.collect_set("message")).alias("messages"))

    participants = F.array_remove(
        F.array_distinct(F.col("messages")["speaker"]), SYSTEM
    )
    examples = conversations.withColumn("participant", F.explode(participants))
    examples = examples.withColumn("messages", F.transform("messages", _render_message))
    rendered = F.transform(
        "messages", lambda msg: F.concat(msg["header"], msg["body"], F.lit("\n"))
    )
    return examples.select(
        "conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _compute_loss_spans("messages").alias("loss_spans"),
    )


def with_token_masks(
    examples: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Add or replace ``token_ids`` and a ``loss_mask`` that is true for tokens within the ``loss_spans``.

    ``vocabulary_path`` is a tiktoken rank file and defaults to the byte-level vocabulary in ``TOKENIZER_DIR``. It is
    read on the driver and sent to the executors. The start and end tokens take the next two ids after the
    vocabulary. Tokens never cross a span boundary.
    """
    path = (
        Path(vocabulary_path)
        if vocabulary_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    vocabulary_bytes = path.read_bytes()

    @F.arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoding = build_chat_encoding(vocabulary_bytes)
        for texts, spans in batches:
            encoded = [
                _tokenize_with_loss_mask(encoding, text.as_py(), row_spans.as_py())
                for text, row_spans in zip(texts, spans)
            ]
            ids = pa.array([ids for ids, _ in encoded], pa.list_(pa.int32()))
            masks = pa.array([mask for _, mask in encoded], pa.list_(pa.bool_()))
            yield pa.StructArray.from_arrays([ids, masks], ["token_ids", "loss_mask"])

    tokens = tokenize("text", "loss_spans")
    return examples.withColumns(
        {"token_ids": tokens["token_ids"], "loss_mask": tokens["loss_mask"]}
    )


def build_chat_encoding(vocabulary_bytes: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a rank file, adding the start and end special tokens."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary_bytes.splitlines())
    }
    special_tokens = {
        token: token_id
        for token_id, token in enumerate((START, END), max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _split_conversations(messages: DataFrame, max_turns: int) -> DataFrame:
    """Assign each message a ``part``. Only long conversations are ranked, and no single task holds one in full."""
    if max_turns < 1:
        raise ValueError("A part holds at least one message.")
    message_counts = messages.groupBy("conv_id").count()
    long_conv_ids = stored(
        message_counts.filter(F.col("count") > max_turns).select("conv_id")
    )
    first_part = F.lit(0).cast("long")
    if long_conv_ids.isEmpty():
        return messages.withColumn("part", first_part)
    long_conv_ids = broadcast_if_small(long_conv_ids)
    ranked = with_global_rank(
        messages.join(long_conv_ids, "conv_id").distinct(),
        ["message"],
        "place",
        within=["conv_id"],
    )
    ranked = stored(
        ranked.withColumn("part", F.floor((F.col("place") - 1) / max_turns))
    )
    split_messages = ranked.drop("place").unionByName(_replicate_system_prompts(ranked))
    return (
        messages.join(long_conv_ids, "conv_id", "left_anti")
        .withColumn("part", first_part)
        .unionByName(split_messages)
    )


def _replicate_system_prompts(ranked: DataFrame) -> DataFrame:
    """Return a copy of a conversation's leading system messages for each later part with a non-system message."""
    is_system = F.col("message.speaker") == SYSTEM
    participant_messages = ranked.filter(~is_system)
    first_positions = participant_messages.groupBy("conv_id").agg(
        F.min("place").alias("first_spoken")
    )
    system_prompts = (
        ranked.filter(is_system)
        .join(first_positions, "conv_id")
        .filter("place < first_spoken")
    )
    parts = participant_messages.select("conv_id", "part").distinct()
    replicated = parts.join(
        system_prompts.withColumnRenamed("part", "own_part"), "conv_id"
    ).filter("part > own_part")
    return replicated.select("conv_id", "message", "part")


def _render_message(message: Column) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker == F.col("participant")
    named_user = F.concat(F.lit("user name="), _escape_special_tokens(speaker))
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(_escape_special_tokens(message["text"]), F.lit(END)).alias("body"),
        is_assistant.alias("own"),
    )


def _escape_special_tokens(text: Column) -> Column:
    for token in (START, END):
        text = F.replace(text, F.lit(token), F.lit(token.replace("<", "<\\")))
    return text


def _compute_loss_spans(messages_col: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["own"], appended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        messages_col,
        F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def _tokenize_with_loss_mask(
    encoding: tiktoken.Encoding, text: str, spans: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    ids, lengths = [], []
    for start, end in zip(boundaries, boundaries[1:]):
        token_offset = len(ids)
        for piece in filter(None, _SPECIAL_TOKEN_PATTERN.split(text[start:end])):
            if piece in (START, END):
                ids.append(encoding.encode_single_token(piece))
            else:
                for chunk in (
                    _LONG_RUN_PATTERN.split(piece)
                    if len(piece) > _MAX_RUN_LENGTH
                    else [piece]
                ):
                    ids += encoding.encode_ordinary(chunk)
        lengths.append(len(ids) - token_offset)
    return np.array(ids, np.int32), np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
