"""Sequence packing for training data, using the Harmonic algorithm (Lee and Lee, 1985).

A piece is in size class ``k`` if ``k`` pieces of its length fit in a sequence and ``k + 1`` do not.
Any ``k`` pieces of that class form a sequence, so a piece's rank within its class determines its
sequence without coordination between workers. Documents are split to avoid excessive padding.

The steps are :func:`tokenize_and_split`, :func:`place_pieces` and :func:`assemble_sequences`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    greatest,
    inline_outer,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from spanloom.llm.arrays import bind, index_range
from spanloom.llm.frames import restore_columns, set_aside
from spanloom.llm.ranking import count_slice_sizes, with_rank
from spanloom.llm.tokenizing import ID_BYTES, token_ids
from spanloom.sources.scratch import materialize

CAPACITY = 4_096

# A split in size class k leaves about 1/k of the piece, so only a few splits are ever needed.
_MAX_CUTS = 6


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def _piece_boundaries(n_tokens: Column, capacity: int, max_padding: float) -> Column:
    """Return the start offset of each piece of a document, followed by the final end offset."""
    min_tail_length = max(int(max_padding * capacity / 3), 1)

    def split_tail(boundaries: Column, _: Column) -> Column:
        last = element_at(boundaries, -1)
        remaining = greatest(n_tokens - last, lit(1))
        max_head_length = greatest(remaining - min_tail_length, lit(1))
        slot_size = floor(capacity / ceil(capacity / max_head_length)).cast("int")
        fits = capacity % remaining <= max_padding * capacity
        return when(fits, boundaries).otherwise(
            array_append(boundaries, last + slot_size)
        )

    starts = sequence(lit(0), n_tokens - 1, lit(capacity))
    return array_append(
        aggregate(index_range(lit(_MAX_CUTS)), starts, split_tail), n_tokens
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = 0.05,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into pieces that pack well.

    Full-length sequences are split off first. The remainder stays whole if a sequence of pieces of
    that length would have a padding fraction of at most ``max_padding``. Otherwise, the largest
    piece that fills a slot exactly and leaves a long enough tail is split off, and the check
    repeats on the tail.

    Returns one row per piece: its ``start`` offset in the document's ids, ``length``, ``token_ids``
    (little-endian 32-bit values), ``doc_tokens`` and ``piece_hash``. Columns other than ``text``
    pass through, unless they have one of those names. A null or empty text yields one piece
    containing only ``end_id``. Rows with null ids and duplicate rows are processed normally.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    ids = token_ids(docs.sparkSession, col("text").cast("string"), tokenizer_file)
    terminated_ids = concat(ids, lit(_token_id_to_bytes(end_id)))
    tokenized = set_aside(docs, "doc_id", "text").withColumn("all_ids", terminated_ids)

    def build_pieces(id_bytes: Column, bounds: Column) -> Column:
        def build_piece(i: Column) -> Column:
            start = bounds[i]
            length = bounds[i + 1] - bounds[i]
            return struct(
                start.cast("long").alias("start"),
                length.cast("long").alias("length"),
                substring(id_bytes, start * ID_BYTES + 1, length * ID_BYTES).alias(
                    "token_ids"
                ),
                element_at(bounds, -1).cast("long").alias("doc_tokens"),
            )

        return transform(index_range(F.size(bounds) - 1), build_piece)

    def split_ids(id_bytes: Column) -> Column:
        n_tokens = (F.length(id_bytes) / ID_BYTES).cast("int")
        return bind(
            _piece_boundaries(n_tokens, capacity, max_padding),
            lambda bounds: build_pieces(id_bytes, bounds),
        )

    pieces = tokenized.select(
        "*", inline_outer(bind(col("all_ids"), split_ids))
    ).withColumn("piece_hash", xxhash64("doc_id", "start", "doc_tokens", "token_ids"))
    output_columns = ("start", "length", "token_ids", "doc_tokens", "piece_hash")
    return restore_columns(pieces, docs, *output_columns).drop("text")


def _plan_sequences(class_sizes: dict[int, int], capacity: int) -> list[tuple]:
    """Return ``(size class, first sequence id, regular piece count, leftover sequence ids)`` rows.

    Regular pieces fill sequences dedicated to their class. Leftover pieces from all classes are
    packed into shared trailing sequences using first-fit decreasing.
    """
    first_shared_id = sum(size // k for k, size in class_sizes.items())
    plan, first_sequence_id, free_space = [], 0, []
    for k, size in sorted(class_sizes.items()):
        slot_size, leftovers, i = capacity // k, [], 0
        while len(leftovers) < size % k:
            if i == len(free_space):
                free_space.append(capacity)
            n_placed = min(size % k - len(leftovers), free_space[i] // slot_size)
            leftovers += [first_shared_id + i] * n_placed
            free_space[i], i = free_space[i] - n_placed * slot_size, i + 1
        plan.append((k, first_sequence_id, size - size % k, leftovers))
        first_sequence_id += size // k
    return plan


def place_pieces(
    pieces: DataFrame, *, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Only ``length`` (from 1 to ``capacity``) and ``piece_hash`` are read; other columns pass
    through. Drop ``token_ids`` first to compute the layout without shuffling the ids. Pieces are
    grouped pseudo-randomly by ``seed``, regardless of partitioning, and identical pieces get
    adjacent positions. Empty input returns an empty DataFrame.
    """
    length = col("length")
    error = raise_error(f"a piece's length must lie between 1 and {capacity}")
    size_class = when(length.between(1, capacity), floor(capacity / length)).otherwise(
        error
    )
    classified = materialize(
        set_aside(pieces, "length", "piece_hash").withColumns(
            {"size_class": size_class, "draw": xxhash64(lit(seed), "piece_hash")}
        )
    )
    slice_sizes = materialize(count_slice_sizes(classified, ["size_class"]))
    # Safe to collect: there are at most 2 * sqrt(capacity) size classes.
    class_sizes = dict(slice_sizes.groupBy("size_class").sum("members").collect())
    plan = pieces.sparkSession.createDataFrame(
        _plan_sequences(class_sizes, capacity),
        "size_class long, first_sequence long, regular long, leftovers array<long>",
    )
    sequence_id = expr(
        "if(rank < regular, first_sequence + rank div size_class, leftovers[int(rank - regular)])"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("size_class", "rank")
    placed = (
        with_rank(classified, slice_sizes, ["size_class"], ["length"])
        .join(broadcast(plan), "size_class")
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
    )
    return restore_columns(placed, pieces, "sequence_id", "offset")


def assemble_sequences(
    placed: DataFrame, *, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and ``piece_lengths``.

    A sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    used = col("used")
    pad_length = (
        when(used.bitwiseAND(used - 1) == 0, 0).otherwise(capacity - used).cast("int")
    )
    pad_bytes = substring(
        lit(_token_id_to_bytes(pad_id) * capacity), 1, pad_length * ID_BYTES
    )
    id_bytes = array_join(col("pieces.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            concat(id_bytes, pad_bytes).alias("token_ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )
