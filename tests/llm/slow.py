"""Naive reference implementations used to compute the operators' expected results."""

import os
import re
import string
import struct
import zlib

from tokenizers import Tokenizer

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(
    text: str | None, pattern: str = NON_WHITESPACE_PATTERN, lower: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {})
    )


def sliding_windows(items: list, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def encode_texts(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def crc(token_ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))
