"""Texts too long to be copied whole into a Python string."""

from __future__ import annotations

from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A longer text is decoded and read in pieces of this size.
PIECE_BYTES = 1 << 20


def text_of(texts: pa.StringArray, k: int) -> pa.Buffer:
    """The bytes of one text where they lie; ``texts[k]`` would copy them."""
    _, offsets, data = texts.buffers()
    begin, end = np.frombuffer(offsets, np.int32)[texts.offset + k :][:2].tolist()
    return data.slice(begin, end - begin)


def decoded_pieces(text: pa.Buffer | Iterable[pa.Buffer], size: int = PIECE_BYTES) -> Iterator[str]:
    """The characters of ``text``, which may come in parts, in pieces of about ``size`` bytes."""
    decoder = getincrementaldecoder("utf-8")()
    for part in (text,) if isinstance(text, pa.Buffer) else text:
        for start in range(0, part.size, size):
            yield decoder.decode(part[start : start + size].to_pybytes())
    yield decoder.decode(b"", final=True)
