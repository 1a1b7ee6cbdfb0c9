"""Cuts texts where a tokenizer cuts them anyway, so that equal parts need to be encoded only once.

A unit begins at a space that has no white space beside it. Tokenizers that keep spaces put such a
space at the start of a token, and those that drop white space end a word there. So the tokens
of a text are those of its units in a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.words import SPACED


def split_units(texts: pa.Array, lead: str = "") -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different units, the number of every unit in order, and how many units each text has.

    ``lead`` is put before every text that is not empty. Null and empty texts have no units.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if lead:
        led = pc.binary_join_element_wise(pa.scalar(lead, pa.large_string()), texts, pa.scalar("", pa.large_string()))
        texts = pc.if_else(pc.equal(texts, ""), texts, led)
    if not len(texts):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    worded, begins = SPACED[data], data == 32
    begins[1:] &= worded[:-1]
    begins[:-1] &= worded[1:]
    filled = np.diff(offsets) > 0
    begins[offsets[1:][filled] - 1] = False
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int64)
    units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = units.dictionary_encode()
    return coded.dictionary.to_pylist(), np.asarray(coded.indices).astype(np.int64), np.diff(np.searchsorted(starts, offsets))
