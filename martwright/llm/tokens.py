"""Tokenize text columns with a tokenizer saved in the `tokenizers` library's file format."""

import json
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode_slices,
    split_by_bytes,
    concat_ranges,
    get_utf8_bytes,
)

ID_BYTES = 4
SUB_BATCH_BYTES = 2 << 20
# Byte-level pre-tokenization regex. Long whitespace runs are matched in chunks to avoid a stack overflow.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512})*\s+(?!\S)|\s+"""
# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Separator for words tokenized in a single call. It cannot occur in a word, which would be split at the space.
WORD_GAP, WORD_GAP_ID = "\x00 \x7f", 2**31 - 1

type Encoder = Callable[[pa.Array], pa.Array]


def encode_token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Encode text as little-endian 32-bit token ids followed by `end_id`. Nulls are treated as empty strings.

    The tokenizer file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    make_encoder = encoder_factory(
        Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = make_encoder()
        for texts in batches:
            yield from map(encoder, split_by_bytes(texts, SUB_BATCH_BYTES))

    return encode(make_valid_utf8(text))


@cache
def encoder_factory(definition: str, end_id: int) -> Callable[[], Encoder]:
    """Return a factory for the fastest encoder guaranteed to produce the same ids as the tokenizer."""
    tokenizer = Tokenizer.from_str(definition)
    if not _is_ranked_byte_bpe(tokenizer):
        return partial(LibraryEncoder, definition, end_id)
    added = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return partial(WordwiseEncoder, _build_byte_ranks(tokenizer), added, end_id)


class LibraryEncoder:
    """Fallback encoder that supports any tokenizer by passing whole texts to the `tokenizers` library."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (np.array([*enc.ids, self._end_id], "<u4").tobytes() for enc in encodings),
            pa.binary(),
        )


class WordwiseEncoder:
    """Byte-level BPE encoder that tokenizes each distinct word once, using the much faster `tiktoken`.

    These tokenizers always start a new token at a space followed by non-whitespace, so it is safe to split there.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int], end_id: int):
        special_tokens = added | {WORD_GAP: WORD_GAP_ID}
        self._merger = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._end_id = end_id
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            WHITESPACE_LEAD_BYTES + [content.encode()[0] for content in added]
        ] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_indices, unique_words = dictionary_encode_slices(
            data, word_offsets[:-1], word_offsets[1:]
        )

        joined_words = (
            WORD_GAP.encode()
            .join([*unique_words.to_numpy(zero_copy_only=False), b""])
            .decode()
        )
        joined_ids = self._merger.encode_to_numpy(joined_words, allowed_special="all")
        starts = np.append(0, np.flatnonzero(joined_ids == WORD_GAP_ID) + 1)
        token_counts = (np.diff(starts) - 1)[word_indices]

        id_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(
            joined_ids[concat_ranges(starts[word_indices], token_counts)],
            id_offsets[1:],
            self._end_id,
        ).astype("<u4")
        byte_offsets = ID_BYTES * (id_offsets + np.arange(len(id_offsets)))
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )


def _is_ranked_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is plain byte-level BPE that always merges the adjacent pair yielding the lowest id.

    This holds if ids increase in merge order and each token's text encodes to that single token. Any adjacent pair
    that concatenates to a token is then the pair given in the merge list.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_plain_special_token, config["added_tokens"]))
    )
    if not is_plain_bpe:
        return False
    vocabulary = model["vocab"]
    merged_ids = [vocabulary["".join(pair)] for pair in model["merges"]]
    return (
        merged_ids == sorted(set(merged_ids))
        and len(vocabulary) == 256 + len(merged_ids)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in vocabulary)
    )


def _is_plain_special_token(added: dict) -> bool:
    """Check whether an added token looks like <|this|> and is matched verbatim."""
    has_options = added["single_word"] or added["lstrip"] or added["rstrip"]
    return not has_options and bool(re.fullmatch(r"<[\w|/]+>", added["content"]))


def _build_byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each token's raw bytes to its id.

    The vocabulary stores visible bytes unchanged and maps the others to code points starting at 256.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
