"""Tokenize conversations into token IDs with a loss mask.

Message content is encoded separately and chat template markers are inserted as reserved IDs, so
content cannot inject a marker or share a token with one. Marker strings in content are also
escaped, so the rendered text stays unambiguous if it is tokenized again.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spanloom.llm.buffers import iter_runs
from spanloom.llm.frames import text_or_empty
from spanloom.llm.tokenizing import broadcast_vocabulary
from spanloom.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import materialize

register_pickle_by_value(__name__)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Chat template: the BOS marker, the opening and closing markers for each known role, and the
# markers before, between and after the name and content of any other role.
BOS_MARKER = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
MARKERS = (
    BOS_MARKER,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the first character of a marker, regardless of how many backslashes follow it.
_MARKER_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(marker[0])}(?=\\*{re.escape(marker[1:])})" for marker in MARKERS
)

# The encoder fails on very long unbroken strings, so chunk content, before a space if possible.
_CHUNK_PATTERN = r"(?s).{1,8192}(?:\Z|(?<=\S)(?= ))|.{1,8192}"

_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_last": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "formatted": pa.string(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_last": pa.bool_(),
        "n_turns": pa.int64(),
        "turns": pa.string(),
        "loss_chars": pa.int64(),
        "loss": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(content: str) -> str:
    """Insert a backslash after the first character of each marker, even if already escaped."""
    return re.sub(_MARKER_ESCAPE_PATTERN, r"\g<0>\\", content)


def unescape(content: str) -> str:
    """Remove the backslashes added by :func:`escape`."""
    return re.sub(rf"({_MARKER_ESCAPE_PATTERN})\\", r"\1", content)


class ChatCodec:
    """Byte-level BPE codec for chat turns. Marker IDs follow the vocabulary's last token ID."""

    def __init__(self, rank_file: bytes) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self.first_reserved + i for i, marker in enumerate(MARKERS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def _encode_content(self, content: str) -> Iterator[int]:
        for chunk in re.findall(_CHUNK_PATTERN, escape(content)):
            yield from self._encoding.encode_ordinary(chunk)

    def encode(
        self, turns: Iterable[tuple[str, str]], *, opens: bool = True
    ) -> np.ndarray:
        """Encode ``(role, content)`` turns as token IDs, prepending the BOS marker if ``opens``."""
        ids = [self.reserved[BOS_MARKER]] if opens else []
        for role, content in turns:
            start_marker, *end_markers = ROLE_MARKERS.get(role, OTHER_ROLE_MARKERS)
            segments = [content] if role in ROLE_MARKERS else [role, content]
            ids.append(self.reserved[start_marker])
            for segment, end_marker in zip(segments, end_markers, strict=True):
                ids += [*self._encode_content(segment), self.reserved[end_marker]]
        return np.array(ids, np.int32)

    def loss_mask(self, ids: np.ndarray, *, learn_stop: bool = False) -> np.ndarray:
        """Return a mask selecting assistant content, including its stop token if ``learn_stop``."""
        is_start, is_end = (
            ids == self.reserved[marker] for marker in ROLE_MARKERS["assistant"]
        )
        depth_deltas = is_start.astype(np.int8) - is_end
        in_response = np.cumsum(depth_deltas) - depth_deltas > 0
        return in_response if learn_stop else in_response & ~is_end

    def render(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, including markers and escapes."""
        return self._encoding.decode(ids.tolist(), errors="strict")

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode the output of :meth:`encode` back into ``(role, content)`` turns."""
        roles = {
            self.reserved[markers[0]]: role for role, markers in ROLE_MARKERS.items()
        }
        marker_positions = np.flatnonzero(ids >= self.first_reserved)
        segments = [
            unescape(self.render(part[1:]))
            for part in np.split(ids, marker_positions)[1:]
        ]
        for i, marker_id in enumerate(ids[marker_positions].tolist()):
            if marker_id in roles:
                yield roles[marker_id], segments[i]
            elif marker_id == self.reserved[OTHER_ROLE_MARKERS[0]]:
                yield segments[i], segments[i + 1]

    def masked_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by ``mask``."""
        return "".join(
            unescape(self.render(ids[a:b])) for a, b in iter_runs(mask) if mask[a]
        )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch, strict=True))), schema=schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def _format_parts(
    vocabulary: Broadcast, learn_stop: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = ChatCodec(vocabulary.value)

    def format_row(row: tuple[pa.Scalar, ...]) -> tuple:
        conv_id, part, is_last, turns = (value.as_py() for value in row)
        ids = codec.encode(
            ((turn["role"], turn["text"]) for turn in turns), opens=part == 0
        )
        mask = codec.loss_mask(ids, learn_stop=learn_stop)
        return conv_id, part, is_last, ids, mask, codec.render(ids)

    return _to_record_batches(map(format_row, _iter_rows(batches)), _FORMATTED_SCHEMA)


def format_conversations(
    turns_df: DataFrame,
    *,
    vocabulary_file: str = VOCABULARY_FILE,
    learn_stop: bool = False,
    part_chars: int = 2**17,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, ``is_last``, ``input_ids``, ``loss_mask`` and the ``formatted``
    text. The mask selects assistant content, including its stop token if ``learn_stop`` is set. To
    bound row size, conversations longer than ``part_chars`` are split at turn boundaries into
    multiple rows, with ``is_last`` set on the final one. Concatenate them in ``part`` order to
    reconstruct the conversation. ``vocabulary_file`` contains the byte-level BPE ranks.

    A null text or role is treated as an empty string, and roles not in the template are encoded by
    name. Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept
    as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    if part_chars < 1:
        raise ValueError(f"part_chars must be positive, not {part_chars}")
    role, text = (
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("number")
    normalized_df = turns_df.select(
        array(col("conv_id").cast("long")).alias("conversation"),
        struct(turn_number, role, text).alias("turn"),
    )
    turn_chars = length("turn.role") + length("turn.text") + 1
    preceding_chars, total_chars = (
        RunningAggregate("sum", turn_chars, frame)
        for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    offsets_df = with_running_aggregates(
        normalized_df,
        ["conversation"],
        "turn",
        before=preceding_chars,
        total=total_chars,
    )
    is_last_turn = coalesce("before", lit(0)) + turn_chars == col("total")
    parts_df = (
        offsets_df.withColumn("part", expr(f"coalesce(before, 0) div {part_chars}"))
        .groupBy("conversation", "part")
        .agg(
            bool_or(is_last_turn).alias("is_last"),
            sort_array(collect_list("turn")).alias("turns"),
        )
        .selectExpr("conversation[0] AS conv_id", "part", "is_last", "turns")
    )
    vocabulary = broadcast_vocabulary(turns_df.sparkSession, vocabulary_file)
    return parts_df.mapInArrow(
        partial(_format_parts, vocabulary, learn_stop),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _decode_parts(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = ChatCodec(vocabulary.value)

    def decode_row(row: tuple[pa.Scalar, ...]) -> tuple:
        ids, mask = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in row[-2:]
        )
        turns = [f"{role}\n{content}\n" for role, content in codec.turns(ids)]
        loss_text = codec.masked_text(ids, mask)
        metadata = (value.as_py() for value in row[:-2])
        return (
            *metadata,
            len(turns),
            "".join(turns),
            len(loss_text),
            loss_text,
            len(codec.render(ids)),
        )

    return _to_record_batches(map(decode_row, _iter_rows(batches)), _DECODED_SCHEMA)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digests(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    parts = (part for batch in batches for part in batch.to_pylist())
    conversations = groupby(parts, lambda part: part["conv_id"])
    return _to_record_batches(
        (compute_digests(*conversation) for conversation in conversations),
        _DIGEST_SCHEMA,
    )


def audit_conversations(
    formatted_df: DataFrame, *, vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """Decode the IDs and masks from :func:`format_conversations` for auditing against the source.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's role and
    content, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    selected by the mask), and ``formatted_chars``. Parts are decoded without a shuffle. Only the
    text of multi-part conversations is shuffled, then hashed incrementally one part at a time.
    """
    vocabulary = broadcast_vocabulary(formatted_df.sparkSession, vocabulary_file)
    is_single_part = (col("part") == 0) & col("is_last")
    text_cols = ("turns", "loss")
    parts_df = materialize(
        formatted_df.select("conv_id", "part", "is_last", "input_ids", "loss_mask")
        .mapInArrow(
            partial(_decode_parts, vocabulary), from_arrow_schema(_DECODED_SCHEMA)
        )
        .withColumns(
            {
                f"{name}_sha256": when(is_single_part, sha2(name, 256))
                for name in text_cols
            }
        )
        .withColumns({name: when(~is_single_part, col(name)) for name in text_cols})
    )
    multi_part_df = (
        parts_df.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))
    )
    return (
        parts_df.where(is_single_part)
        .select(*_DIGEST_SCHEMA.names)
        .union(multi_part_df)
    )
