"""Word tokenization that splits text on Unicode script boundaries."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode_slices,
    get_utf8_bytes,
)

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 2 in the order above; 1 covers all other scripts.
NO_SCRIPT, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = 2 + len(SCRIPT_RANGES)


class Words(NamedTuple):
    """The words in a batch of texts, in order. `spelling` indexes into `spellings`, the distinct words in UTF-32."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    spellings: pa.Array


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Only letters and combining marks have a script."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            table[first : last + 1] = script_id
    categories = "".join(map(unicodedata.category, map(chr, range(len(table)))))
    table[~np.isin(np.frombuffer(categories[::2].encode(), "S1"), [b"L", b"M"])] = (
        NO_SCRIPT
    )
    return table


def split_words(texts: pa.Array, script_table: np.ndarray) -> Words:
    """Split texts into lowercased runs of same-script letters. Offsets are in code points, relative to each text."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        get_utf8_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    text_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    script_ids = script_table[code_points]

    is_boundary = np.ones(len(script_ids) + 1, bool)
    is_boundary[1:-1] = script_ids[1:] != script_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = script_ids[boundaries[:-1]] != NO_SCRIPT
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]

    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    base_offsets = text_offsets[text_indices]
    return Words(
        text_indices,
        starts - base_offsets,
        ends - base_offsets,
        script_ids[starts],
        *dictionary_encode_slices(code_points, starts, ends)
    )
