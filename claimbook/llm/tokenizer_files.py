"""Tokenizer vocabulary files, read on the driver and sent to the executors."""

import os
from pathlib import Path

# Limits the broadcast size. The largest public vocabularies are about half this size.
MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large for a vocabulary"
        )
    return Path(path).read_bytes()
