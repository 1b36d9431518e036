"""Find record boundaries in a chunked CSV byte stream.

Scanning a chunk requires only the *quote state* of the preceding bytes. Each state is encoded as a
short byte prefix that reproduces it, so the usual CSV regexes can be applied to prefix + chunk.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark import cloudpickle

from claimbook.functions import delimited

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 256 * 1024
# A file whose first record does not end within this limit is quarantined as non-tabular.
MAX_HEADER_BYTES = 1024 * 1024
ENDLESS_HEADER = "endless_header"

FILE_START = b""
FIELD_START = b";"
IN_TEXT = b"x"
IN_QUOTES = b';"'
CONTINUATION_STATES = (FIELD_START, IN_TEXT, IN_QUOTES)

_LINES = rf"(?:(?:{delimited.RECORD})?+\r?\n)++"
_COMPLETE_LINES = re.compile(_LINES.encode())
_HEADER_LINE = re.compile(rf"{delimited.HEADER}\r?\n".encode())
_HEADER = re.compile(delimited.HEADER.encode())
_OPEN_QUOTE = re.compile(delimited.UNCLOSED_QUOTE.encode())


def scan_chunk(state: bytes, chunk: bytes) -> tuple[int, bytes]:
    """Return the offset of the last record boundary in ``chunk`` (0 if none) and the next state."""
    remainder, boundary = state + chunk, 0
    if match := _COMPLETE_LINES.match(remainder):
        remainder = FIELD_START + remainder[match.end() :]
        boundary = match.end() - len(state)
    if _OPEN_QUOTE.match(remainder):
        return boundary, IN_QUOTES
    # A quote right after a closing quote enters the quoted state, just as at the start of a field.
    return boundary, FIELD_START if _OPEN_QUOTE.match(remainder + b'"') else IN_TEXT


def read_file_header(
    stream: BinaryIO, block_bytes: int
) -> tuple[bytes, bytes | None, int]:
    """Return the bytes read, the header (None if too long) and the header's end offset."""
    buffer = b""
    while not (match := _HEADER_LINE.match(buffer)):
        if len(buffer) >= MAX_HEADER_BYTES:
            return buffer, None, 0
        if not (chunk := stream.read(max(block_bytes, len(buffer)))):
            match = _HEADER.match(buffer)
            break
        buffer += chunk
    return (buffer, match[1], match.end()) if match else (buffer, b"", len(buffer))


def split_into_blocks(
    chunks: Iterable[bytes], state: bytes
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(block, ends_on_record_boundary)`` pairs, each block spanning at most two chunks.

    Always yields at least one block. The last is complete unless the stream ends inside quotes.
    """
    chunks = iter(chunks)
    remainder, chunk = b"", next(chunks, b"")
    for next_chunk in chunks:
        boundary, state = scan_chunk(state, chunk)
        end = boundary or len(chunk)
        yield remainder + chunk[:end], boundary > 0
        remainder, chunk = chunk[end:], next_chunk
    yield remainder + chunk, not _OPEN_QUOTE.match(state + chunk)
