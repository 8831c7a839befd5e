"""Encode full texts as token IDs using a pretrained tokenizer file."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from spanloom.llm.buffers import counts_to_offsets, get_string_buffers, iter_text_slices
from spanloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4

# Bytes of text that share one word cache, and words whose IDs are held as Python lists at once.
_CACHE_BYTES = 40 * 2**20
_WORDS_PER_BATCH = 500

# Latin, Greek and Cyrillic letters. None of them combines with an adjacent character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Sample text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = "It's  a Test,\tof 12.5 words.\n\nÉté, naïve... (x)  y. \r\n"


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. Relative paths resolve against ``TOKENIZER_DIR``."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer_file)
    return spark.sparkContext.broadcast(path.read_bytes())


def _pack_token_ids(ids: list[list[int]]) -> pa.Array:
    values = pa.py_buffer(np.fromiter(chain.from_iterable(ids), "<u4"))
    offsets = (
        counts_to_offsets(np.fromiter(map(len, ids), np.int64)) * ID_BYTES
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), values]
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return _pack_token_ids([encoding.ids for encoding in encodings])


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between an ASCII letter and a following full stop or comma."""
    data, offsets = get_string_buffers(texts)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    lowercased = data[before_punct] | 0x20
    split_points = before_punct[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
    buffers = [
        offsets + np.searchsorted(split_points, offsets),
        np.insert(data, split_points, ord(" ")),
    ]
    spaced_texts = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
    return pc.ascii_split_whitespace(spaced_texts.cast(pa.string()))


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a single-word encoder with a fast path for words made of plain letters.

    The fast path normalizes with a lookup table and calls the model directly, because the
    tokenizer's normalization and pre-tokenization take several times as long as its merge step.
    """

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    char_map = {
        letter: first[1:-1]
        for letter, (first, *rest) in pieces_by_letter.items()
        if not rest
    }
    fast_path_chars = set(char_map)
    translation_table = str.maketrans(char_map)
    tokenize = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(fast_path_chars.issuperset(token.content) for token in added_tokens):
        fast_path_chars.clear()

    def encode(word: str) -> list[int]:
        if fast_path_chars.issuperset(word):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode


def _encode_by_word(encode: Callable, batch: pa.RecordBatch) -> Iterator[pa.Array]:
    """Encode each distinct word once, then concatenate the token IDs of each text's words."""
    slices = [
        _split_words(text_slice["text"]) for text_slice in iter_text_slices([batch])
    ]
    offsets = [words.offsets for words in slices]
    slices = (
        pa.chunked_array([words.values for words in slices]).dictionary_encode().chunks
    )
    distinct_words = slices[0].dictionary
    starts = range(0, len(distinct_words), _WORDS_PER_BATCH)
    chunks = (distinct_words.slice(start, _WORDS_PER_BATCH) for start in starts)
    encoded_words = pa.concat_arrays(
        [_pack_token_ids(list(map(encode, chunk.to_pylist()))) for chunk in chunks]
    )
    for slice_offsets, words in zip(offsets, slices, strict=True):
        yield pc.binary_join(
            pa.ListArray.from_arrays(slice_offsets, encoded_words.take(words.indices)),
            b"",
        )


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokenize ``text`` into a binary of little-endian 32-bit IDs, without adding special tokens.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. If the tokenizer drops
    whitespace and never merges across words, words are encoded once per batch instead of once per
    occurrence, which gives the same IDs several times faster. Null text produces no IDs.
    """
    vocabulary = broadcast_vocabulary(spark, tokenizer_file)

    @arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = pa.record_batch({"text": [_PROBE_TEXT]})
        batches = (pa.record_batch({"text": column}) for column in columns)
        encode_by_word = partial(_encode_by_word, _make_word_encoder(tokenizer))
        if next(encode_by_word(probe)) == _encode_texts(tokenizer, probe["text"]):
            for batch in iter_text_slices(batches, _CACHE_BYTES):
                yield from encode_by_word(batch)
        else:
            yield from (
                _encode_texts(tokenizer, batch["text"])
                for batch in iter_text_slices(batches)
            )

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return encode.asNondeterministic()(make_valid_utf8(coalesce(text, lit(""))))
